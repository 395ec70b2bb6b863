-- Fitted degradation line at 50 even tyre ages.
WITH q AS (
    WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL)
    SELECT session_id, driver, lap_number, lap_time_ms,
           lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id) AS quick_in_session,
           lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS quick_for_driver
    FROM l
)
, laps AS (
    SELECT l.session_id, l.compound, l.tyre_life, q.lap_time_ms / 1000.0 AS s
    FROM q JOIN (SELECT DISTINCT * FROM lap_times) l
      ON l.session_id = q.session_id AND l.driver = q.driver AND l.lap_number = q.lap_number
    WHERE q.quick_in_session AND l.tyre_life IS NOT NULL
      AND l.compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
),
fit AS (
    SELECT session_id, compound, count(*) AS laps,
           CASE WHEN var_pop(tyre_life) = 0 THEN NULL ELSE regr_slope(s, tyre_life) END AS slope,
           CASE WHEN var_pop(tyre_life) = 0 THEN NULL ELSE regr_intercept(s, tyre_life) END AS base,
           min(tyre_life) AS lo, max(tyre_life) AS hi
    FROM laps GROUP BY ALL HAVING count(*) >= 8
)
SELECT session_id, compound, CAST(i AS BIGINT) AS point, lo + i * (hi - lo) / 49 AS tyre_life,
       base + slope * (lo + i * (hi - lo) / 49) AS predicted_s
FROM fit, range(50) t(i)
WHERE slope IS NOT NULL
