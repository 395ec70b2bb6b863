-- Places gained from grid to finish in races and sprints.
WITH r AS (
    SELECT DISTINCT session_id, driver,
           CASE WHEN lower(CAST(grid_position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE grid_position END AS g,
           CASE WHEN lower(CAST(position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE position END AS p
    FROM session_results
)
SELECT r.session_id, driver, TRY_CAST(g AS BIGINT) AS grid_position, TRY_CAST(p AS BIGINT) AS position,
       TRY_CAST(g AS BIGINT) - TRY_CAST(p AS BIGINT) AS gained,
       CASE WHEN g - p > 0 THEN 'gained' WHEN g - p < 0 THEN 'lost' ELSE 'level' END AS outcome
FROM r JOIN timing_sessions s ON s.session_id = r.session_id
WHERE s.session_type IN ('R', 'S') AND g IS NOT NULL AND p IS NOT NULL
