-- Pace of every stint over its representative laps, first and last lap left out.
WITH l AS (SELECT DISTINCT * FROM lap_times),
q AS (
    SELECT session_id, driver, lap_number,
           lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS quick
    FROM l WHERE lap_time_ms IS NOT NULL
),
used AS (
    SELECT session_id, driver, stint, compound, count(*) AS n FROM l
    WHERE stint IS NOT NULL AND compound IS NOT NULL GROUP BY ALL
),
most AS (
    SELECT session_id, driver, stint, arg_min(compound, (-n, compound)) AS compound FROM used GROUP BY ALL
),
stints AS (
    SELECT session_id, driver, stint, min(lap_number) AS first_lap, max(lap_number) AS last_lap
    FROM l WHERE stint IS NOT NULL GROUP BY ALL
)
SELECT s.session_id, s.driver, s.stint, any_value(m.compound) AS compound, s.first_lap, s.last_lap,
       count(q.lap_number) AS laps, median(CASE WHEN q.quick THEN l.lap_time_ms / 1000.0::DOUBLE END) AS median_s,
       avg(CASE WHEN q.quick THEN l.lap_time_ms / 1000.0::DOUBLE END) AS mean_s
FROM stints s
LEFT JOIN most m ON m.session_id = s.session_id AND m.driver = s.driver AND m.stint = s.stint
JOIN l ON l.session_id = s.session_id AND l.driver = s.driver AND l.stint = s.stint
LEFT JOIN q ON q.session_id = l.session_id AND q.driver = l.driver AND q.lap_number = l.lap_number
    AND q.quick AND l.lap_number > s.first_lap AND l.lap_number < s.last_lap
GROUP BY s.session_id, s.driver, s.stint, s.first_lap, s.last_lap
