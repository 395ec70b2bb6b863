"""Every named query runs on the odd table set and returns its documented columns."""

from __future__ import annotations

import pytest

from pitwall.plans import jobs, reports, timing, warehouse

# Output columns of each query, in order.
COLUMNS = {
    "approx_lap_quantiles": ['session_id', 'driver', 'laps', 'p10_ms', 'p50_ms', 'p90_ms'],
    "avg_pit_stop": ['series', 'season_year', 'circuit_id', 'stops', 'avg_duration_seconds'],
    "championship_counts": ['series', 'nationality', 'championships'],
    "championship_progression": ['series', 'year', 'round', 'driver', 'leader_rank', 'team', 'cumulative_points'],
    "check_accepted_values": ['table_name', 'column_name', 'value', 'rows'],
    "check_champion_max_points": ['series', 'season_year', 'driver_id', 'points', 'max_points'],
    "check_not_null": ['table_name', 'column_name', 'null_rows'],
    "check_one_champion": ['series', 'season_year', 'champions'],
    "check_ranges": ['table_name', 'column_name', 'severity', 'failures'],
    "check_relationships": ['rule', 'series', 'key_text', 'rows'],
    "check_unique_keys": ['table_name', 'series', 'key_text', 'occurrences'],
    "circuit_race_counts": ['series', 'circuit_id', 'circuit_name', 'latitude', 'longitude', 'races', 'first_season', 'last_season'],
    "constructor_career": ['series', 'constructor_id', 'constructor_name', 'nationality', 'first_season', 'last_season', 'seasons_contested', 'races_entered', 'championships', 'wins', 'podium_finishes', 'poles', 'career_points'],
    "constructor_dominance": ['series', 'season_year', 'constructor_id', 'wins', 'race_entries', 'share'],
    "corner_analysis": ['session_id', 'comp_driver', 'ref_driver', 'ref_lap', 'comp_lap', 'corners', 'net_ms', 'worst_corner', 'best_corner'],
    "corner_segments": ['session_id', 'corner_order', 'label', 'number', 'distance', 'seg_start', 'seg_end'],
    "corner_summary": ['session_id', 'comp_driver', 'kind', 'rank', 'label', 'time_lost_ms', 'net_ms'],
    "corner_time_loss": ['session_id', 'comp_driver', 'corner_order', 'label', 'time_lost_ms', 'cumulative_ms'],
    "corrected_race_pace": ['session_id', 'driver', 'laps', 'pace_gap_s', 'fuel_s_per_lap', 'wear_s_per_lap'],
    "cumulative_points": ['series', 'year', 'round', 'driver', 'points', 'cumulative_points'],
    "degradation_curve": ['session_id', 'compound', 'point', 'tyre_life', 'predicted_s'],
    "delta_time": ['session_id', 'comp_driver', 'time_ms', 'distance', 'delta_ms'],
    "dim_circuit": ['series', 'circuit_id', 'circuit_name', 'locality', 'country', 'latitude', 'longitude', 'wikipedia_url'],
    "dim_driver": ['series', 'driver_id', 'driver_code', 'full_name', 'given_name', 'family_name', 'date_of_birth', 'nationality', 'permanent_number', 'wikipedia_url'],
    "dim_race": ['series', 'season_year', 'round_number', 'race_name', 'race_date', 'race_time_utc', 'race_month', 'circuit_id', 'circuit_name', 'locality', 'country'],
    "dim_season": ['series', 'season_year', 'decade', 'era', 'wikipedia_url'],
    "dim_status": ['series', 'status_id', 'status_text', 'occurrence_count', 'status_group'],
    "dominance_map": ['session_id', 'time_ms', 'distance', 'winner', 'x_rot', 'y_rot', 'next_x', 'next_y'],
    "driver_career": ['series', 'driver_id', 'full_name', 'driver_code', 'nationality', 'first_season', 'last_season', 'seasons_contested', 'race_entries', 'championships', 'wins', 'podiums', 'poles', 'points_finishes', 'dnfs', 'career_points', 'win_rate', 'podium_rate'],
    "driver_network_rating": ['series', 'driver_id', 'duels', 'duels_won', 'rating'],
    "driving_profile": ['session_id', 'driver', 'laps', 'samples', 'top_speed', 'full_throttle_share', 'braking_share'],
    "enriched_results": ['series', 'season_year', 'round_number', 'driver_id', 'constructor_id', 'circuit_id', 'race_date', 'car_number', 'grid_position', 'finish_position', 'position_text', 'points', 'laps_completed', 'race_time_millis', 'fastest_lap_rank', 'fastest_lap_number', 'fastest_lap_time', 'status_text', 'position_order', 'is_classified_finish', 'is_win', 'is_podium', 'is_pole', 'is_points_scorer', 'is_dnf'],
    "era_leaderboard": ['series', 'era', 'driver_id', 'titles', 'wins', 'podiums', 'points'],
    "fastest_drivers": ['session_id', 'rank', 'driver', 'best_ms'],
    "fastest_lap_per_driver": ['session_id', 'driver', 'lap_number', 'lap_time_ms', 'sector1_ms', 'sector2_ms', 'sector3_ms', 'compound', 'tyre_life'],
    "fct_constructor_standings": ['series', 'season_year', 'constructor_id', 'final_round', 'championship_position', 'points', 'wins', 'is_champion'],
    "fct_driver_standings": ['series', 'season_year', 'driver_id', 'constructor_id', 'final_round', 'championship_position', 'points', 'wins', 'is_champion'],
    "fct_pit_stops": ['series', 'season_year', 'round_number', 'driver_id', 'stop_number', 'lap_number', 'time_of_day', 'duration_seconds'],
    "fct_qualifying": ['series', 'season_year', 'round_number', 'driver_id', 'constructor_id', 'qualifying_position', 'q1_time', 'q2_time', 'q3_time', 'q1_seconds', 'q2_seconds', 'q3_seconds', 'best_qualifying_seconds'],
    "fct_race_results": ['series', 'season_year', 'round_number', 'driver_id', 'constructor_id', 'circuit_id', 'race_date', 'car_number', 'grid_position', 'finish_position', 'position_text', 'points', 'laps_completed', 'race_time_millis', 'fastest_lap_rank', 'fastest_lap_number', 'fastest_lap_time', 'position_order', 'is_classified_finish', 'is_win', 'is_podium', 'is_pole', 'is_points_scorer', 'is_dnf'],
    "flatten_circuits": ['series', 'circuit_id', 'circuit_name', 'locality', 'country', 'lat', 'lng', 'url'],
    "flatten_constructor_standings": ['series', 'season', 'round', 'constructor_id', 'position', 'points', 'wins'],
    "flatten_constructors": ['series', 'constructor_id', 'name', 'nationality', 'url'],
    "flatten_driver_standings": ['series', 'season', 'round', 'driver_id', 'constructor_id', 'position', 'points', 'wins'],
    "flatten_drivers": ['series', 'driver_id', 'permanent_number', 'code', 'given_name', 'family_name', 'date_of_birth', 'nationality', 'url'],
    "flatten_pit_stops": ['series', 'season', 'round', 'driver_id', 'stop', 'lap', 'time_of_day', 'duration_s'],
    "flatten_qualifying": ['series', 'season', 'round', 'driver_id', 'constructor_id', 'position', 'q1', 'q2', 'q3'],
    "flatten_races": ['series', 'season', 'round', 'race_name', 'circuit_id', 'date', 'time', 'url'],
    "flatten_results": ['series', 'season', 'round', 'driver_id', 'constructor_id', 'car_number', 'grid', 'position', 'position_text', 'points', 'laps', 'status', 'time_millis', 'fastest_lap_rank', 'fastest_lap_number', 'fastest_lap_time'],
    "flatten_seasons": ['series', 'season', 'url'],
    "flatten_status": ['series', 'status_id', 'status', 'count'],
    "landing_audit": ['series', 'collection', 'season', 'round', 'batch_id', 'landed_pages', 'broken_pages', 'copies', 'expected_items', 'landed_items', 'complete', 'is_current'],
    "lap_distance": ['session_id', 'driver', 'lap_number', 'time_ms', 'distance', 'speed', 'throttle', 'brake', 'gear', 'x', 'y'],
    "lap_telemetry": ['session_id', 'driver', 'lap_number', 'time_ms', 'speed', 'throttle', 'brake', 'gear', 'x', 'y'],
    "lap_time_evolution": ['session_id', 'driver', 'lap_number', 'lap_time_s'],
    "lap_time_seconds": ['series', 'season', 'round', 'driver_id', 'q1', 'q1_seconds', 'q2', 'q2_seconds', 'q3', 'q3_seconds'],
    "mart_export": ['table_name', 'row_count'],
    "minisector_dominance": ['session_id', 'minisector', 'winner', 'mean_speed'],
    "pace_distribution": ['session_id', 'pace_order', 'driver', 'laps', 'q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'outliers'],
    "page_items": ['series', 'collection', 'season', 'round', 'page_offset', 'list_index', 'item'],
    "page_stream_ingest": ['series', 'season', 'round', 'driver_id', 'constructor_id', 'car_number', 'grid', 'position', 'position_text', 'points', 'laps', 'status', 'time_millis', 'fastest_lap_rank', 'fastest_lap_number', 'fastest_lap_time'],
    "pole_time": ['series', 'circuit_id', 'pole_time_seconds', 'sessions'],
    "positions_gained": ['session_id', 'driver', 'grid_position', 'position', 'gained', 'outcome'],
    "qualifying_gaps": ['session_id', 'time_rank', 'driver', 'team', 'best_ms', 'gap_ms', 'gap_label', 'pole_time', 'result_position'],
    "quality_suite": ['rule_name', 'failures', 'status'],
    "quick_laps": ['session_id', 'driver', 'lap_number', 'lap_time_ms', 'quick_in_session', 'quick_for_driver'],
    "race_classification": ['session_id', 'rank', 'driver', 'full_name', 'team', 'position', 'grid_position', 'points', 'status'],
    "race_lap_chart": ['session_id', 'driver', 'lap_number', 'lap_end_ms', 'running_position', 'gap_to_leader_ms', 'interval_ms'],
    "recent_champions": ['series', 'season_year', 'champion_driver', 'champion_constructor'],
    "report_measures": ['series', 'dimension', 'value', 'race_entries', 'wins', 'podiums', 'poles', 'points', 'dnfs', 'win_rate', 'finish_rate', 'championships', 'avg_pit_stop_s', 'pole_time_s'],
    "result_measures": ['series', 'season_year', 'driver_id', 'race_entries', 'wins', 'podiums', 'poles', 'points', 'dnfs', 'win_rate', 'finish_rate'],
    "season_backfill": ['table_name', 'row_count'],
    "season_dataset_build": ['series', 'year', 'round', 'event_name', 'country', 'driver', 'full_name', 'team', 'grid', 'position', 'points', 'status'],
    "season_driver_standings": ['series', 'year', 'position', 'driver', 'team', 'points'],
    "season_headline": ['series', 'year', 'rounds', 'leader', 'leader_points', 'leading_team', 'team_points'],
    "season_refresh": ['series', 'table_name', 'season', 'rows_in_season'],
    "season_results_matrix": ['series', 'season_year', 'driver_id', 'round_1', 'round_2', 'round_3', 'round_4', 'round_5', 'round_6', 'round_7', 'round_8', 'round_9', 'round_10', 'round_11', 'round_12', 'round_13', 'round_14', 'round_15', 'round_16', 'round_17', 'round_18', 'round_19', 'round_20', 'round_21', 'round_22', 'round_23', 'round_24'],
    "season_summary": ['series', 'season_year', 'races', 'drivers', 'constructors', 'champion_driver', 'champion_constructor'],
    "season_team_standings": ['series', 'year', 'position', 'team', 'points'],
    "sector_gaps": ['session_id', 'driver', 'sector', 'sector_ms', 'gap_ms', 'label'],
    "select_seasons": ['series', 'season', 'round', 'driver_id', 'stop', 'lap', 'time_of_day', 'duration_s'],
    "session_pace": ['series', 'year', 'round', 'session_id', 'session_type', 'driver', 'laps', 'median_lap_s'],
    "stage_results": ['series', 'season_year', 'round_number', 'driver_id', 'constructor_id', 'car_number', 'grid_position', 'finish_position', 'position_text', 'points', 'laps_completed', 'status_text', 'race_time_millis', 'fastest_lap_rank', 'fastest_lap_number', 'fastest_lap_time'],
    "staging_build": ['table_name', 'column_name', 'data_type', 'row_count', 'non_null', 'distinct_values'],
    "standings_audit": ['kind', 'series', 'season_year', 'entity_id', 'standings_points', 'results_points', 'points_gap', 'standings_wins', 'results_wins', 'agrees'],
    "status_group_lookup": ['status', 'status_group'],
    "teammate_battles": ['series', 'year', 'team', 'driver1', 'driver2', 'race_d1', 'race_d2', 'quali_d1', 'quali_d2', 'points_d1', 'points_d2'],
    "telemetry_comparison": ['session_id', 'comp_driver', 'side', 'driver', 'lap_number', 'time_ms', 'distance', 'speed', 'throttle', 'brake', 'gear', 'lap_gap_ms'],
    "telemetry_comparison_grid": ['session_id', 'comp_driver', 'distance', 'ref_driver', 'ref_time_ms', 'comp_time_ms', 'delta_ms', 'ref_speed', 'comp_speed', 'ref_throttle', 'comp_throttle', 'ref_brake', 'comp_brake', 'ref_gear', 'comp_gear'],
    "time_at_distance": ['session_id', 'driver', 'lap_number', 'distance', 'time_ms', 'speed'],
    "top_champions": ['series', 'rank', 'driver_id', 'full_name', 'championships', 'wins'],
    "top_constructors_by_wins": ['series', 'rank', 'constructor_id', 'constructor_name', 'wins', 'races_entered', 'championships'],
    "top_drivers_by_wins": ['series', 'rank', 'driver_id', 'full_name', 'wins', 'race_entries', 'podiums', 'championships', 'win_rate'],
    "tyre_degradation": ['session_id', 'compound', 'laps', 'slope_s_per_lap', 'base_lap_s'],
    "tyre_stints": ['session_id', 'driver', 'stint', 'compound', 'first_lap', 'last_lap', 'laps'],
    "tyre_strategy": ['session_id', 'driver', 'lap_number', 'stint', 'compound'],
    "warehouse_build": ['table_name', 'row_count'],
    "weekend_headline": ['series', 'year', 'round', 'event_name', 'p1', 'p2', 'p3', 'pole_driver', 'pole_time'],
}


def plan(name):
    for module in (warehouse, timing, jobs, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_query_columns_on_odd_tables(spark, odd, name):
    df = plan(name)(spark, odd)
    assert df.columns == COLUMNS[name]
    df.write.format("noop").mode("overwrite").save()
