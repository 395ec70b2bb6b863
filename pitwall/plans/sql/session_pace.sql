-- Median representative lap of every weekend driver in every weekend session.
WITH l AS (SELECT DISTINCT * FROM lap_times),
t AS (SELECT * FROM l WHERE lap_time_ms IS NOT NULL),
q AS (
    SELECT *, lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS quick
    FROM t
),
pace AS (
    SELECT session_id, driver, count(*) AS laps, median(lap_time_ms) / 1000.0 AS median_lap_s
    FROM q WHERE quick GROUP BY ALL
),
weekend_drivers AS (
    SELECT DISTINCT s.series, s.year, s.round, l.driver
    FROM l JOIN timing_sessions s ON s.session_id = l.session_id
)
SELECT s.series, s.year, s.round, s.session_id, s.session_type, d.driver,
       coalesce(p.laps, 0) AS laps, p.median_lap_s
FROM timing_sessions s
JOIN weekend_drivers d ON d.series = s.series AND d.year = s.year AND d.round = s.round
LEFT JOIN pace p ON p.session_id = s.session_id AND p.driver = d.driver
