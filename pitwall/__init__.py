"""pitwall: motor-racing analytics on Spark.

Two data paths share this package:

* the warehouse path turns landed JSON pages of a racing-results API into raw
  tables, a star schema (dimensions and facts), reporting marts, leaderboards
  and data-quality checks;
* the timing path turns session results, lap times and car telemetry into
  classification, lap-pace, tyre, season and corner-by-corner analyses.

Every operator is a ``DataFrame -> DataFrame`` transformation that handles all
series, seasons, sessions and laps in one Spark job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
