-- Qualifying order by best lap with gap to pole, labels and pole time.
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL),
r AS (
    SELECT DISTINCT session_id, driver, team,
           CASE WHEN lower(CAST(position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE position END AS position
    FROM session_results
),
best AS (
    SELECT l.session_id, l.driver, min(lap_time_ms) AS best_ms
    FROM l JOIN timing_sessions s ON s.session_id = l.session_id
    WHERE s.session_type IN ('Q', 'SQ')
    GROUP BY ALL
),
j AS (
    SELECT b.*, r.team, TRY_CAST(r.position AS BIGINT) AS result_position,
           min(best_ms) OVER (PARTITION BY b.session_id) AS pole_ms
    FROM best b JOIN r ON r.session_id = b.session_id AND r.driver = b.driver
)
SELECT session_id,
       row_number() OVER (PARTITION BY session_id ORDER BY best_ms, driver) AS time_rank,
       driver, team, best_ms, best_ms - pole_ms AS gap_ms,
       CASE WHEN best_ms = pole_ms THEN 'POLE'
            ELSE '+' || printf('%.3f', (best_ms - pole_ms) / 1000.0) || 's' END AS gap_label,
       CAST(pole_ms // 60000 AS VARCHAR) || ':' || printf('%06.3f', (pole_ms % 60000) / 1000.0)
           AS pole_time,
       result_position
FROM j
