-- Season points per driver and team from race results.
WITH ds AS (
    SELECT s.series, s.year, r.driver, r.team,
           CASE WHEN lower(CAST(r.points AS VARCHAR)) LIKE '%nan' THEN NULL ELSE r.points END AS points
    FROM timing_sessions s JOIN (SELECT DISTINCT * FROM session_results) r USING (session_id)
    WHERE s.session_type = 'R' AND s.round >= 1
),
t AS (
    SELECT series, year, driver, team, sum(coalesce(points, 0)) AS points
    FROM ds WHERE driver IS NOT NULL AND team IS NOT NULL GROUP BY ALL
)
SELECT series, year,
       row_number() OVER (PARTITION BY series, year ORDER BY points DESC, driver, team) AS position,
       driver, team, points
FROM t
