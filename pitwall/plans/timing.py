"""The timing path as a graph of lazy DataFrames.

:class:`Timing` reads sessions, results, laps and car samples once, removes
delivered copies, and derives every session, season and telemetry analysis
from them. Shared intermediates (quick laps, lap distance, lap pairs) are
built once per graph and reused by the queries that need them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import alignment, pace, race_control, similarity, track
from pitwall.operators import laps as lp
from pitwall.operators import season as se
from pitwall.operators import telemetry as tl
from pitwall.session import new_job_dir, stored
from pitwall.sources.tables import read_table, table_glob
from pitwall.streaming.running_order import read_running_order, start_running_order


class Timing:
    def __init__(self, sessions: DataFrame, results: DataFrame, laps: DataFrame,
                 samples: DataFrame | None = None):
        self.sessions = sessions
        self.results_raw = results
        self.laps_raw = laps
        self.samples_raw = samples

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "Timing":
        return cls(read_table(spark, root, "timing_sessions"),
                   read_table(spark, root, "session_results"),
                   read_table(spark, root, "lap_times"),
                   read_table(spark, root, "car_samples"))

    # ----------------------------------------------------------- clean inputs
    @cached_property
    def results(self) -> DataFrame:
        return lp.clean_results(self.results_raw)

    @cached_property
    def laps(self) -> DataFrame:
        return lp.clean_laps(self.laps_raw)

    # ------------------------------------------------------------------- laps
    @cached_property
    def classification(self) -> DataFrame:
        return lp.race_classification(self.results)

    @cached_property
    def quick(self) -> DataFrame:
        return lp.quick_laps(self.laps)

    @cached_property
    def fastest_laps(self) -> DataFrame:
        return lp.fastest_lap_per_driver(self.laps)

    @cached_property
    def qualifying_gaps(self) -> DataFrame:
        return lp.qualifying_gaps(self.laps, self.results, self.sessions)

    @cached_property
    def tyre_strategy(self) -> DataFrame:
        return lp.tyre_strategy(self.laps, self.classification, self.sessions)

    @cached_property
    def fastest_drivers(self) -> DataFrame:
        return lp.fastest_drivers(self.quick)

    # ----------------------------------------------------------------- season
    @cached_property
    def season(self) -> DataFrame:
        return se.season_dataset(self.sessions, self.results_raw)

    @cached_property
    def driver_standings(self) -> DataFrame:
        return se.driver_standings(self.season)

    @cached_property
    def team_standings(self) -> DataFrame:
        return se.team_standings(self.season)

    @cached_property
    def cumulative_points(self) -> DataFrame:
        return se.cumulative_points(self.season)

    # -------------------------------------------------------------- telemetry
    @cached_property
    def telemetry(self) -> DataFrame:
        return tl.lap_telemetry(self.laps_raw, self.samples_raw)

    @cached_property
    def distance(self) -> DataFrame:
        return tl.lap_distance(self.telemetry)

    @cached_property
    def fastest_distance(self) -> DataFrame:
        """Distance along each driver's fastest lap, the only laps that comparisons read."""
        chosen = self.laps.join(self.fastest_laps.select(*lp.LAP_KEY), lp.LAP_KEY, "left_semi")
        return tl.lap_distance(tl.chosen_lap_telemetry(chosen, self.samples_raw))

    def telemetry_of(self, chosen: DataFrame) -> DataFrame:
        """Telemetry of the laps whose keys are in ``chosen``; other laps are left out before slicing."""
        laps = self.laps.join(chosen.select(*lp.LAP_KEY), lp.LAP_KEY, "left_semi")
        return tl.lap_telemetry(laps, self.samples_raw)

    @cached_property
    def pairs(self) -> DataFrame:
        return tl.lap_pairs(self.laps)

    @cached_property
    def delta(self) -> DataFrame:
        return tl.delta_time(self.fastest_distance, self.pairs)

    @cached_property
    def segments(self) -> DataFrame:
        return tl.corner_segments(self.sessions, self.fastest_distance, tl.reference_laps(self.laps))

    @cached_property
    def corner_losses(self) -> DataFrame:
        return tl.corner_time_loss(self.delta, self.segments, self.pairs)

    @cached_property
    def corner_summary(self) -> DataFrame:
        return tl.corner_summary(self.corner_losses)

    @cached_property
    def dominance(self) -> DataFrame:
        return tl.minisector_dominance(self.fastest_distance, self.laps, self.fastest_drivers)


def _t(spark: SparkSession, root: str) -> Timing:
    return Timing.from_root(spark, root)


# ------------------------------------------------------------- lap queries


def race_classification(spark, root):
    return _t(spark, root).classification


def quick_laps(spark, root):
    return _t(spark, root).quick.select(*lp.QUICK_LAP_COLUMNS)


def fastest_lap_per_driver(spark, root):
    return _t(spark, root).fastest_laps


def lap_time_evolution(spark, root):
    t = _t(spark, root)
    return lp.lap_time_evolution(t.quick, t.classification, t.sessions)


def tyre_strategy(spark, root):
    return _t(spark, root).tyre_strategy


def tyre_stints(spark, root):
    return lp.tyre_stints(_t(spark, root).tyre_strategy)


def qualifying_gaps(spark, root):
    return _t(spark, root).qualifying_gaps


def sector_gaps(spark, root):
    t = _t(spark, root)
    return lp.sector_gaps(t.qualifying_gaps, t.fastest_laps)


def positions_gained(spark, root):
    t = _t(spark, root)
    return lp.positions_gained(t.results, t.sessions)


def session_pace(spark, root):
    t = _t(spark, root)
    return lp.session_pace(t.quick, t.laps, t.sessions)


def pace_distribution(spark, root):
    t = _t(spark, root)
    return lp.pace_distribution(t.quick, t.classification, t.sessions)


def tyre_degradation(spark, root):
    return lp.tyre_degradation(_t(spark, root).quick)


def degradation_curve(spark, root):
    return lp.degradation_curve(_t(spark, root).quick)


def fastest_drivers(spark, root):
    return _t(spark, root).fastest_drivers


def weekend_headline(spark, root):
    t = _t(spark, root)
    return lp.weekend_headline(t.sessions, t.classification, t.qualifying_gaps)


def approx_lap_quantiles(spark, root):
    return lp.approx_lap_quantiles(_t(spark, root).quick)


# ---------------------------------------------------------- season queries


def season_driver_standings(spark, root):
    return _t(spark, root).driver_standings


def season_team_standings(spark, root):
    return _t(spark, root).team_standings


def cumulative_points(spark, root):
    return _t(spark, root).cumulative_points


def championship_progression(spark, root):
    t = _t(spark, root)
    return se.championship_progression(t.cumulative_points, t.season)


def teammate_battles(spark, root):
    return se.teammate_battles(_t(spark, root).season)


def season_headline(spark, root):
    t = _t(spark, root)
    return se.season_headline(t.season, t.driver_standings, t.team_standings)


def lap_consistency(spark, root):
    return lp.lap_consistency(_t(spark, root).quick)


def stint_pace(spark, root):
    t = _t(spark, root)
    return lp.stint_pace(t.laps, t.quick)


def race_lap_chart(spark, root):
    t = _t(spark, root)
    return lp.race_lap_chart(t.laps, t.sessions)


def corrected_race_pace(spark, root):
    t = _t(spark, root)
    return pace.corrected_race_pace(t.quick, t.sessions)


# ------------------------------------------------------- telemetry queries


def lap_telemetry(spark, root):
    return _t(spark, root).telemetry


def lap_distance(spark, root):
    return _t(spark, root).distance


def telemetry_comparison(spark, root):
    t = _t(spark, root)
    return tl.telemetry_comparison(t.fastest_distance, t.pairs)


def time_at_distance(spark, root):
    return tl.time_at_distance(_t(spark, root).distance)


def delta_time(spark, root):
    return _t(spark, root).delta


def corner_segments(spark, root):
    return _t(spark, root).segments


def corner_time_loss(spark, root):
    return _t(spark, root).corner_losses


def corner_summary(spark, root):
    return _t(spark, root).corner_summary


def corner_analysis(spark, root):
    t = _t(spark, root)
    return tl.corner_analysis(t.pairs, t.corner_losses)


def minisector_dominance(spark, root):
    return _t(spark, root).dominance


def dominance_map(spark, root):
    t = _t(spark, root)
    return tl.dominance_map(t.fastest_distance, t.laps, t.fastest_drivers, t.dominance, t.sessions)


def telemetry_comparison_grid(spark, root):
    t = _t(spark, root)
    return tl.telemetry_comparison_grid(t.fastest_distance, t.pairs)


def driving_profile(spark, root):
    """Use of the car over all representative laps; other laps are left out before slicing."""
    t = _t(spark, root)
    return tl.driving_profile(t.telemetry_of(t.quick.filter("quick_for_driver")))


def neutralised_laps(spark, root):
    t = _t(spark, root)
    return race_control.neutralised_laps(t.laps, t.sessions)


def pit_stop_cost(spark, root):
    t = _t(spark, root)
    return race_control.pit_stop_cost(t.laps, t.quick, lp.race_lap_chart(t.laps, t.sessions), t.sessions)


def tyre_wear_interval(spark, root):
    return pace.tyre_wear_interval(_t(spark, root).quick)


def found_corners(spark, root):
    t = _t(spark, root)
    return track.found_corners(t.fastest_distance, tl.reference_laps(t.laps), t.sessions)


def aligned_speed_gap(spark, root):
    t = _t(spark, root)
    return alignment.aligned_speed_gap(t.fastest_distance, t.pairs)


def similar_laps(spark, root):
    """The five most similar laps of other sessions for every representative lap."""
    t = _t(spark, root)
    distance = tl.lap_distance(t.telemetry_of(t.quick.filter("quick_for_driver")))
    return similarity.similar_laps(tl.speed_traces(distance, similarity.POINTS))


def racing_line_offset(spark, root):
    t = _t(spark, root)
    telemetry = t.telemetry_of(t.quick.filter("quick_for_driver")).select(*lp.LAP_KEY, "time_ms", "x", "y")
    # Stored, as it is read for the line and in every search.
    return track.racing_line_offset(stored(telemetry), tl.reference_laps(t.laps))


def corner_tyre_wear(spark, root):
    t = _t(spark, root)
    fitted = lp.fitted_laps(t.quick)
    distance = tl.lap_distance(t.telemetry_of(fitted)).select(*lp.LAP_KEY, "time_ms", "distance")
    return track.corner_tyre_wear(stored(distance), fitted, t.segments)


def teammate_corner_report(spark, root):
    t = _t(spark, root)
    distance = stored(t.fastest_distance)  # read by pairs, bounds, deltas and corner speeds
    pairs = stored(track.teammate_pairs(t.laps, t.results, distance))
    return track.teammate_corner_report(pairs, distance, t.sessions)


def live_running_order(spark, root):
    """Stream the laps under ``root`` into the running order of every race and sprint, and return it."""
    state = new_job_dir(spark, "live_running_order")
    sessions = read_table(spark, root, "timing_sessions")
    start_running_order(spark, table_glob(root, "lap_times"), sessions, state).awaitTermination()
    return read_running_order(spark, state)
