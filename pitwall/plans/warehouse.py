"""The warehouse path as a graph of lazy DataFrames.

:class:`Warehouse` wires landed pages through raw tables, staging, the star
schema and the reporting marts. Nothing runs until a result is written or
collected, so Catalyst sees (and prunes) the whole graph from the page scan
to the mart a query asks for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import audit, rating, reporting, staging, star
from pitwall.session import new_job_dir
from pitwall.sources import feed, flatten, sinks
from pitwall.sources.tables import read_table


class Warehouse:
    """Raw tables, star schema and marts derived from landed pages.

    With ``store``, each raw table is written to that folder when something
    first needs it. A plan with many branches, such as the data checks, then
    reads stored columns instead of parsing the pages in every branch, and
    collections that nothing asks for are never parsed.
    """

    def __init__(self, pages: DataFrame, status_groups: DataFrame | None = None,
                 first_season: int = 1950, last_season: int | None = 2026,
                 store: str | None = None):
        self.pages = pages
        self.store = store
        self.status_groups = status_groups
        self.first_season = first_season
        self.last_season = last_season

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kwargs) -> "Warehouse":
        return cls(read_table(spark, root, "feed_pages"),
                   read_table(spark, root, "status_groups"), **kwargs)

    @classmethod
    def from_raw(cls, raw: dict[str, DataFrame], status_groups: DataFrame | None = None,
                 **kwargs) -> "Warehouse":
        """A warehouse over raw tables already landed (for example read back)."""
        wh = cls(None, status_groups, **kwargs)
        for name, df in raw.items():
            wh.__dict__[f"raw_{name}"] = df
        return wh

    def __getitem__(self, name: str) -> DataFrame:
        """Any table by name, built when asked for."""
        return getattr(self, name)

    # ------------------------------------------------------------- raw tables
    def _raw(self, name: str) -> DataFrame:
        df = flatten.FLATTENERS[name](self.pages)
        if self.store is None:
            return df
        sinks.write_counted(df, f"{self.store}/{name}")
        return sinks.read_landed(df.sparkSession, self.store, name, df.schema)

    @cached_property
    def raw_seasons(self) -> DataFrame:
        return self._raw("seasons")

    @cached_property
    def raw_circuits(self) -> DataFrame:
        return self._raw("circuits")

    @cached_property
    def raw_drivers(self) -> DataFrame:
        return self._raw("drivers")

    @cached_property
    def raw_constructors(self) -> DataFrame:
        return self._raw("constructors")

    @cached_property
    def raw_status(self) -> DataFrame:
        return self._raw("status")

    @cached_property
    def raw_races(self) -> DataFrame:
        return self._raw("races")

    @cached_property
    def raw_results(self) -> DataFrame:
        return self._raw("results")

    @cached_property
    def raw_qualifying(self) -> DataFrame:
        return self._raw("qualifying")

    @cached_property
    def raw_pit_stops(self) -> DataFrame:
        return flatten.select_seasons(self._raw("pit_stops"), self.raw_races,
                                      self.first_season, self.last_season)

    @cached_property
    def raw_driver_standings(self) -> DataFrame:
        return self._raw("driver_standings")

    @cached_property
    def raw_constructor_standings(self) -> DataFrame:
        return self._raw("constructor_standings")

    def raw_tables(self) -> dict[str, DataFrame]:
        """The eleven raw tables by name."""
        return {name: getattr(self, f"raw_{name}") for name in flatten.FLATTENERS}

    # ---------------------------------------------------------------- staging
    @cached_property
    def staged_results(self) -> DataFrame:
        return staging.stage_results(self.raw_results)

    @cached_property
    def qualifying_seconds(self) -> DataFrame:
        return staging.qualifying_seconds(self.raw_qualifying)

    # ------------------------------------------------------------------- star
    @cached_property
    def enriched_results(self) -> DataFrame:
        return star.enrich_results(self.staged_results, self.raw_races)

    @cached_property
    def fct_race_results(self) -> DataFrame:
        return star.fct_race_results(self.enriched_results)

    @cached_property
    def fct_qualifying(self) -> DataFrame:
        return star.fct_qualifying(self.raw_qualifying)

    @cached_property
    def fct_pit_stops(self) -> DataFrame:
        return star.fct_pit_stops(self.raw_pit_stops)

    @cached_property
    def fct_driver_standings(self) -> DataFrame:
        return star.fct_driver_standings(self.raw_driver_standings)

    @cached_property
    def fct_constructor_standings(self) -> DataFrame:
        return star.fct_constructor_standings(self.raw_constructor_standings)

    @cached_property
    def dim_driver(self) -> DataFrame:
        return star.dim_driver(self.raw_drivers)

    @cached_property
    def dim_constructor(self) -> DataFrame:
        return star.dim_constructor(self.raw_constructors)

    @cached_property
    def dim_circuit(self) -> DataFrame:
        return star.dim_circuit(self.raw_circuits)

    @cached_property
    def dim_race(self) -> DataFrame:
        return star.dim_race(self.raw_races, self.raw_circuits)

    @cached_property
    def dim_season(self) -> DataFrame:
        return star.dim_season(self.raw_seasons)

    @cached_property
    def dim_status(self) -> DataFrame:
        return star.dim_status(self.raw_status, self.status_groups)

    # ------------------------------------------------------------------ marts
    @cached_property
    def driver_career(self) -> DataFrame:
        return reporting.driver_career(self.fct_race_results, self.fct_driver_standings,
                                       self.dim_driver)

    @cached_property
    def constructor_career(self) -> DataFrame:
        return reporting.constructor_career(self.fct_race_results,
                                            self.fct_constructor_standings,
                                            self.dim_constructor)

    @cached_property
    def season_summary(self) -> DataFrame:
        return reporting.season_summary(self.fct_race_results, self.fct_driver_standings,
                                        self.fct_constructor_standings, self.dim_driver,
                                        self.dim_constructor)

    STAR_TABLES = ("dim_driver", "dim_constructor", "dim_circuit", "dim_race", "dim_season",
                   "dim_status", "fct_race_results", "fct_qualifying", "fct_pit_stops",
                   "fct_driver_standings", "fct_constructor_standings")
    MARTS = ("driver_career", "constructor_career", "season_summary")

    def star_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.STAR_TABLES}

    def marts(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.MARTS}

    def checked_tables(self) -> dict[str, DataFrame]:
        """Every table the data checks read."""
        return {**self.star_tables(), **self.marts(), "enriched_results": self.enriched_results}


# ------------------------------------------------------------------ queries


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_root(spark, root)


def _stored(spark: SparkSession, df: DataFrame, name: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written as a table in a fresh job folder, and read back from there."""
    folder = new_job_dir(spark, name)
    sinks.write_counted(df, f"{folder}/{name}", partition_by)
    return sinks.read_landed(spark, folder, name, df.schema)


def _stored_fact(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _stored(spark, getattr(_wh(spark, root), name), name, ["series", "season_year"])


def page_items(spark: SparkSession, root: str) -> DataFrame:
    """Current landed pages unwrapped into one row per list element (JSON text)."""
    return feed.page_items(read_table(spark, root, "feed_pages"))


def flatten_seasons(spark, root):
    return flatten.flatten_seasons(read_table(spark, root, "feed_pages"))


def flatten_circuits(spark, root):
    return flatten.flatten_circuits(read_table(spark, root, "feed_pages"))


def flatten_drivers(spark, root):
    return flatten.flatten_drivers(read_table(spark, root, "feed_pages"))


def flatten_constructors(spark, root):
    return flatten.flatten_constructors(read_table(spark, root, "feed_pages"))


def flatten_status(spark, root):
    return flatten.flatten_status(read_table(spark, root, "feed_pages"))


def flatten_races(spark, root):
    return flatten.flatten_races(read_table(spark, root, "feed_pages"))


def flatten_results(spark, root):
    return flatten.flatten_results(read_table(spark, root, "feed_pages"))


def flatten_qualifying(spark, root):
    return flatten.flatten_qualifying(read_table(spark, root, "feed_pages"))


def flatten_pit_stops(spark, root):
    return flatten.flatten_pit_stops(read_table(spark, root, "feed_pages"))


def flatten_driver_standings(spark, root):
    return flatten.flatten_driver_standings(read_table(spark, root, "feed_pages"))


def flatten_constructor_standings(spark, root):
    return flatten.flatten_constructor_standings(read_table(spark, root, "feed_pages"))


def status_group_lookup(spark, root):
    """The status → group lookup, text kept exactly."""
    return read_table(spark, root, "status_groups").select("status", "status_group")


def select_seasons(spark, root):
    """Pit stops of the default season range that belong to known races."""
    return _wh(spark, root).raw_pit_stops


def stage_results(spark, root):
    return _wh(spark, root).staged_results


def lap_time_seconds(spark, root):
    return _wh(spark, root).qualifying_seconds


def surrogate_keys(spark, root):
    """Hashed surrogate keys of every staged result."""
    return staging.result_keys(_wh(spark, root).staged_results)


def enriched_results(spark, root):
    return _wh(spark, root).enriched_results


def fct_race_results(spark, root):
    """The fact written as a table partitioned by season, read back."""
    return _stored_fact(spark, root, "fct_race_results")


def fct_qualifying(spark, root):
    """The fact written as a table partitioned by season, read back."""
    return _stored_fact(spark, root, "fct_qualifying")


def fct_pit_stops(spark, root):
    """The fact written as a table partitioned by season, read back."""
    return _stored_fact(spark, root, "fct_pit_stops")


def fct_driver_standings(spark, root):
    """The fact written as a table partitioned by season, read back."""
    return _stored_fact(spark, root, "fct_driver_standings")


def fct_constructor_standings(spark, root):
    """The fact written as a table partitioned by season, read back."""
    return _stored_fact(spark, root, "fct_constructor_standings")


def dim_driver(spark, root):
    return _wh(spark, root).dim_driver


def dim_constructor(spark, root):
    return _wh(spark, root).dim_constructor


def dim_circuit(spark, root):
    return _wh(spark, root).dim_circuit


def dim_race(spark, root):
    return _wh(spark, root).dim_race


def dim_season(spark, root):
    return _wh(spark, root).dim_season


def dim_status(spark, root):
    return _wh(spark, root).dim_status


def driver_career(spark, root):
    """The mart written as a table, read back."""
    return _stored(spark, _wh(spark, root).driver_career, "driver_career")


def constructor_career(spark, root):
    """The mart written as a table, read back."""
    return _stored(spark, _wh(spark, root).constructor_career, "constructor_career")


def season_summary(spark, root):
    """The mart written as a table, read back."""
    return _stored(spark, _wh(spark, root).season_summary, "season_summary")


def top_drivers_by_wins(spark, root):
    """All-time leaderboard: the 15 drivers with most wins in each series."""
    return reporting.top_drivers(_wh(spark, root).driver_career, 15)


def top_champions(spark, root):
    return reporting.top_champions(_wh(spark, root).driver_career, 15)


def top_constructors_by_wins(spark, root):
    return reporting.top_constructors(_wh(spark, root).constructor_career, 15)


def recent_champions(spark, root):
    return reporting.recent_champions(_wh(spark, root).season_summary, 20)


def result_measures(spark, root):
    return reporting.result_measures(_wh(spark, root).fct_race_results,
                                     ["series", "season_year", "driver_id"])


def championship_counts(spark, root):
    wh = _wh(spark, root)
    return reporting.championship_counts(wh.fct_driver_standings, wh.dim_driver)


def avg_pit_stop(spark, root):
    wh = _wh(spark, root)
    return reporting.avg_pit_stop(wh.fct_pit_stops, wh.dim_race)


def pole_time(spark, root):
    wh = _wh(spark, root)
    return reporting.pole_time(wh.fct_qualifying, wh.dim_race)


def era_leaderboard(spark, root):
    wh = _wh(spark, root)
    return reporting.era_leaderboard(wh.fct_race_results, wh.fct_driver_standings, wh.dim_season)


def constructor_dominance(spark, root):
    return reporting.constructor_dominance(_wh(spark, root).fct_race_results)


def circuit_race_counts(spark, root):
    wh = _wh(spark, root)
    return reporting.circuit_race_counts(wh.dim_race, wh.dim_circuit)


def season_results_matrix(spark, root):
    return reporting.season_results_matrix(_wh(spark, root).fct_race_results, 24)


def report_measures(spark, root):
    wh = _wh(spark, root)
    return reporting.report_measures(wh.enriched_results, wh.fct_qualifying, wh.fct_pit_stops,
                                     wh.fct_driver_standings, wh.dim_race, wh.dim_season)


def driver_network_rating(spark, root):
    return rating.driver_network_rating(_wh(spark, root).fct_race_results)


def standings_audit(spark, root):
    """Driver and constructor standings against the race results they rest on."""
    wh = _wh(spark, root)
    drivers = audit.standings_audit(wh.fct_race_results, wh.fct_driver_standings, "driver_id")
    teams = audit.standings_audit(wh.fct_race_results, wh.fct_constructor_standings, "constructor_id")
    both = drivers.withColumn("kind", F.lit("driver")).unionByName(teams.withColumn("kind", F.lit("constructor")))
    return both.select("kind", *drivers.columns[:3], "standings_points", "results_points", "points_gap",
                       "standings_wins", "results_wins", "agrees")
