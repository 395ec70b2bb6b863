-- Quick-lap times of the top five finishers of races and sprints.
WITH r AS (
    SELECT DISTINCT session_id, driver, CASE WHEN lower(CAST(position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE position END AS p
    FROM session_results
),
ranked AS (
    SELECT session_id, driver,
           row_number() OVER (PARTITION BY session_id ORDER BY p ASC NULLS LAST, driver) AS rank
    FROM r
),
top AS (
    SELECT k.session_id, k.driver FROM ranked k JOIN timing_sessions s USING (session_id)
    WHERE s.session_type IN ('R', 'S') AND k.rank <= 5
),
l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL),
q AS (
    SELECT *, lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id) AS quick
    FROM l
)
SELECT q.session_id, q.driver, q.lap_number, q.lap_time_ms / 1000.0 AS lap_time_s
FROM q JOIN top ON top.session_id = q.session_id AND top.driver = q.driver
WHERE q.quick
