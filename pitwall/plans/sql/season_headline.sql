-- Rounds so far with the leading driver and team.
WITH ds AS (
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
),
ts AS (
    WITH ds AS (
        SELECT s.series, s.year, r.team,
               CASE WHEN lower(CAST(r.points AS VARCHAR)) LIKE '%nan' THEN NULL ELSE r.points END AS points
        FROM timing_sessions s JOIN (SELECT DISTINCT * FROM session_results) r USING (session_id)
        WHERE s.session_type = 'R' AND s.round >= 1
    ),
    t AS (SELECT series, year, team, sum(coalesce(points, 0)) AS points
          FROM ds WHERE team IS NOT NULL GROUP BY ALL)
    SELECT series, year,
           row_number() OVER (PARTITION BY series, year ORDER BY points DESC, team) AS position,
           team, points
    FROM t
)
, rounds AS (
    SELECT s.series, s.year, count(DISTINCT s.round) AS rounds
    FROM timing_sessions s JOIN (SELECT DISTINCT session_id FROM session_results) r USING (session_id)
    WHERE s.session_type = 'R' AND s.round >= 1 GROUP BY ALL
)
SELECT k.series, k.year, k.rounds, d.driver AS leader, d.points AS leader_points,
       t.team AS leading_team, t.points AS team_points
FROM rounds k
LEFT JOIN ds d ON d.series = k.series AND d.year = k.year AND d.position = 1
LEFT JOIN ts t ON t.series = k.series AND t.year = k.year AND t.position = 1
