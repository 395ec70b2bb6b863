-- Head-to-head of the two drivers of each two-driver team.
WITH
    ds AS (
        SELECT s.series, s.year, s.round, r.driver, r.team,
               CASE WHEN lower(CAST(r.grid_position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE r.grid_position END AS grid,
               CASE WHEN lower(CAST(r.position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE r.position END AS position,
               CASE WHEN lower(CAST(r.points AS VARCHAR)) LIKE '%nan' THEN NULL ELSE r.points END AS points
        FROM timing_sessions s JOIN (SELECT DISTINCT * FROM session_results) r USING (session_id)
        WHERE s.session_type = 'R' AND s.round >= 1
    ),
    rows AS (SELECT * FROM ds WHERE team IS NOT NULL AND driver IS NOT NULL),
    per AS (
        SELECT series, year, team, driver, min(round) AS first_round,
               arg_min(position, round) AS first_pos, sum(coalesce(points, 0)) AS pts
        FROM rows GROUP BY ALL
    ),
    ordered AS (
        SELECT *, row_number() OVER (PARTITION BY series, year, team
                                     ORDER BY first_round, first_pos ASC NULLS LAST, driver) AS k,
               count(*) OVER (PARTITION BY series, year, team) AS n
        FROM per
    ),
    pair AS (
        SELECT a.series, a.year, a.team, a.driver AS driver1, b.driver AS driver2,
               a.pts AS p1, b.pts AS p2
        FROM ordered a JOIN ordered b ON a.series = b.series AND a.year = b.year AND a.team = b.team
        WHERE a.n = 2 AND a.k = 1 AND b.k = 2
    ),
    h2h AS (
        SELECT p.series, p.year, p.team,
               count(*) FILTER (WHERE x.position < y.position) AS race_d1,
               count(*) FILTER (WHERE y.position < x.position) AS race_d2,
               count(*) FILTER (WHERE x.grid < y.grid) AS quali_d1,
               count(*) FILTER (WHERE y.grid < x.grid) AS quali_d2
        FROM pair p
        JOIN rows x ON x.series = p.series AND x.year = p.year AND x.team = p.team AND x.driver = p.driver1
        JOIN rows y ON y.series = p.series AND y.year = p.year AND y.team = p.team AND y.driver = p.driver2
                   AND y.round = x.round
        GROUP BY ALL
    )
    SELECT p.series, p.year, p.team, p.driver1, p.driver2, coalesce(h.race_d1, 0) AS race_d1,
           coalesce(h.race_d2, 0) AS race_d2, coalesce(h.quali_d1, 0) AS quali_d1,
           coalesce(h.quali_d2, 0) AS quali_d2, CAST(trunc(p.p1) AS BIGINT) AS points_d1,
           CAST(trunc(p.p2) AS BIGINT) AS points_d2
    FROM pair p LEFT JOIN h2h h ON h.series = p.series AND h.year = p.year AND h.team = p.team
