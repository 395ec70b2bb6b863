-- Finishing order of every session: copies once, NaN as null, missing positions last.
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
