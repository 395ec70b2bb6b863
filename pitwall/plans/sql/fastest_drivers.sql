-- Three drivers with the best single representative lap per session.
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL),
q AS (
    SELECT *, lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id) AS quick
    FROM l
),
best AS (SELECT session_id, driver, min(lap_time_ms) AS best_ms FROM q WHERE quick GROUP BY ALL)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY best_ms, driver) AS rank,
       driver, best_ms
FROM best
QUALIFY rank <= 3
