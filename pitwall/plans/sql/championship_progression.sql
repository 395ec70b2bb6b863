-- Cumulative points of the eight leaders at the latest round.
WITH c AS (
    WITH ds AS (
        SELECT s.series, s.year, s.round, r.driver,
               CASE WHEN lower(CAST(r.points AS VARCHAR)) LIKE '%nan' THEN NULL ELSE r.points END AS points
        FROM timing_sessions s JOIN (SELECT DISTINCT * FROM session_results) r USING (session_id)
        WHERE s.session_type = 'R' AND s.round >= 1
    ),
    rounds AS (SELECT DISTINCT series, year, round FROM ds),
    drivers AS (SELECT DISTINCT series, year, driver FROM ds WHERE driver IS NOT NULL),
    pts AS (SELECT series, year, round, driver, sum(coalesce(points, 0)) AS p
            FROM ds WHERE driver IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT r.series, r.year, r.round, d.driver, coalesce(p.p, 0) AS points
        FROM rounds r JOIN drivers d ON d.series = r.series AND d.year = r.year
        LEFT JOIN pts p ON p.series = r.series AND p.year = r.year AND p.round = r.round
                       AND p.driver = d.driver
    )
    SELECT series, year, round, driver, points,
           sum(points) OVER (PARTITION BY series, year, driver ORDER BY round
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
    FROM grid
)
, ds AS (
    SELECT s.series, s.year, s.round, r.driver, r.team
    FROM timing_sessions s JOIN (SELECT DISTINCT * FROM session_results) r USING (session_id)
    WHERE s.session_type = 'R' AND s.round >= 1 AND r.driver IS NOT NULL
),
last AS (SELECT series, year, max(round) AS round FROM c GROUP BY ALL),
leaders AS (
    SELECT c.series, c.year, c.driver,
           row_number() OVER (PARTITION BY c.series, c.year ORDER BY c.cumulative_points DESC, c.driver)
               AS leader_rank
    FROM c JOIN last l ON l.series = c.series AND l.year = c.year AND l.round = c.round
    QUALIFY leader_rank <= 8
),
first_team AS (
    SELECT series, year, driver, team FROM ds
    QUALIFY row_number() OVER (PARTITION BY series, year, driver
                               ORDER BY round, team IS NULL, team) = 1
)
SELECT c.series, c.year, c.round, c.driver, l.leader_rank, f.team, c.cumulative_points
FROM c JOIN leaders l ON l.series = c.series AND l.year = c.year AND l.driver = c.driver
LEFT JOIN first_team f ON f.series = c.series AND f.year = c.year AND f.driver = c.driver
