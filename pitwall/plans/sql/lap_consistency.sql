-- Spread of each driver's representative laps in each session.
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL),
q AS (
    SELECT session_id, driver, lap_time_ms / 1000.0::DOUBLE AS s,
           lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS quick
    FROM l
)
SELECT session_id, driver, count(*) AS laps, avg(s) AS mean_s, stddev_samp(s) AS std_s,
       quantile_cont(s, 0.75) - quantile_cont(s, 0.25) AS iqr_s
FROM q WHERE quick GROUP BY session_id, driver
