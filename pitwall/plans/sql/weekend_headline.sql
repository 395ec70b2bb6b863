-- Podium and fastest qualifier of every race weekend.
WITH c AS (
    WITH r AS (
        SELECT DISTINCT session_id, driver, full_name, team,
               CASE WHEN lower(CAST(grid_position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE grid_position END AS grid_position,
               CASE WHEN lower(CAST(position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE position END AS position,
               CASE WHEN lower(CAST(points AS VARCHAR)) LIKE '%nan' THEN NULL ELSE points END AS points,
               status
        FROM session_results
    )
    SELECT session_id,
           row_number() OVER (PARTITION BY session_id ORDER BY position ASC NULLS LAST, driver) AS rank,
           driver, full_name, team,
           TRY_CAST(position AS BIGINT) AS position, TRY_CAST(grid_position AS BIGINT) AS grid_position,
           points, status
    FROM r
),
g AS (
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
)
, races AS (SELECT * FROM timing_sessions WHERE session_type = 'R'),
podium AS (
    SELECT c.session_id,
           arg_min(c.full_name, c.driver) FILTER (WHERE c.position = 1) AS p1,
           arg_min(c.full_name, c.driver) FILTER (WHERE c.position = 2) AS p2,
           arg_min(c.full_name, c.driver) FILTER (WHERE c.position = 3) AS p3
    FROM c GROUP BY c.session_id
),
pole AS (
    SELECT s.series, s.year, s.round, g.driver AS pole_driver, g.pole_time
    FROM g JOIN timing_sessions s ON s.session_id = g.session_id
    WHERE s.session_type = 'Q' AND g.time_rank = 1
)
SELECT r.series, r.year, r.round, r.event_name, p.p1, p.p2, p.p3, pl.pole_driver, pl.pole_time
FROM races r LEFT JOIN podium p ON p.session_id = r.session_id
LEFT JOIN pole pl ON pl.series = r.series AND pl.year = r.year AND pl.round = r.round
