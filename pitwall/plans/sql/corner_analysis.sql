-- Per compared lap: corners, net gap, worst and best corner.
WITH dist AS (
    WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL),
    c AS (SELECT DISTINCT * FROM car_samples),
    t AS (
        SELECT l.session_id, l.driver, l.lap_number, c.session_time_ms - l.lap_start_ms AS time_ms,
               c.speed, c.throttle, c.brake, c.gear, c.x, c.y
        FROM c JOIN l ON c.session_id = l.session_id AND c.driver = l.driver
         AND c.session_time_ms >= l.lap_start_ms AND c.session_time_ms < l.lap_start_ms + l.lap_time_ms
        WHERE c.speed IS NOT NULL
    )
    SELECT session_id, driver, lap_number, time_ms,
           sum(speed / 3.6 * (time_ms - coalesce(prev, 0)) / 1000.0) OVER (
               PARTITION BY session_id, driver, lap_number ORDER BY time_ms
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distance,
           speed, throttle, brake, gear, x, y
    FROM (SELECT *, lag(time_ms) OVER (PARTITION BY session_id, driver, lap_number ORDER BY time_ms)
                    AS prev FROM t)
),
fl AS (
    WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL)
    SELECT session_id, driver, lap_number, lap_time_ms, sector1_ms, sector2_ms, sector3_ms,
           compound, tyre_life
    FROM l
    QUALIFY row_number() OVER (PARTITION BY session_id, driver ORDER BY lap_time_ms, lap_number) = 1
)
, ref AS (
    SELECT * FROM fl
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY lap_time_ms, driver) = 1
),
pairs AS (
    SELECT f.session_id, f.driver AS comp_driver, f.lap_number AS comp_lap,
           f.lap_time_ms AS comp_time_ms, r.driver AS ref_driver, r.lap_number AS ref_lap,
           r.lap_time_ms AS ref_time_ms
    FROM fl f JOIN ref r ON r.session_id = f.session_id AND f.driver <> r.driver
),
knots AS (
    SELECT p.session_id, p.comp_driver, d.distance AS x, max(d.time_ms) AS y_last,
           min(d.time_ms) AS y_first
    FROM pairs p JOIN dist d ON d.session_id = p.session_id AND d.driver = p.comp_driver
                            AND d.lap_number = p.comp_lap
    GROUP BY ALL
),
kk AS (
    SELECT *, lead(x) OVER w AS nx, lead(y_first) OVER w AS ny,
           first_value(y_first) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
               AS y0
    FROM knots WINDOW w AS (PARTITION BY session_id, comp_driver ORDER BY x)
),
firsts AS (SELECT DISTINCT session_id, comp_driver, y0 FROM kk),
probes AS (
    SELECT p.session_id, p.comp_driver, d.time_ms, d.distance
    FROM pairs p JOIN dist d ON d.session_id = p.session_id AND d.driver = p.ref_driver
                            AND d.lap_number = p.ref_lap
),
delta AS (
    SELECT pr.session_id, pr.comp_driver, pr.time_ms, pr.distance,
           CASE WHEN k.x IS NULL THEN f.y0 WHEN k.nx IS NULL THEN k.y_last
                ELSE k.y_last + (pr.distance - k.x) / (k.nx - k.x) * (k.ny - k.y_last) END
               - pr.time_ms AS delta_ms
    FROM probes pr
    JOIN firsts f ON f.session_id = pr.session_id AND f.comp_driver = pr.comp_driver
    ASOF LEFT JOIN kk k ON k.session_id = pr.session_id AND k.comp_driver = pr.comp_driver
                       AND pr.distance >= k.x
),
extent AS (
    SELECT r.session_id, min(d.distance) AS lo, max(d.distance) AS hi
    FROM ref r JOIN dist d ON d.session_id = r.session_id AND d.driver = r.driver
                          AND d.lap_number = r.lap_number
    GROUP BY ALL
),
corners AS (
    SELECT session_id, c.number AS number, c.letter AS letter, c.distance AS distance
    FROM (SELECT session_id, unnest(corners) AS c FROM timing_sessions
          WHERE corners IS NOT NULL AND len(corners) > 0)
),
segments AS (
    SELECT c.session_id,
           row_number() OVER w AS corner_order,
           'T' || CAST(c.number AS VARCHAR) || coalesce(c.letter, '') AS label,
           c.number, c.distance,
           coalesce((lag(c.distance) OVER w + c.distance) / 2, e.lo) AS seg_start,
           coalesce((c.distance + lead(c.distance) OVER w) / 2, e.hi) AS seg_end
    FROM corners c JOIN extent e ON e.session_id = c.session_id
    WINDOW w AS (PARTITION BY c.session_id ORDER BY c.distance, c.number)
),
dk AS (
    SELECT session_id, comp_driver, distance AS x, arg_max(delta_ms, time_ms) AS y_last,
           arg_min(delta_ms, time_ms) AS y_first
    FROM delta GROUP BY ALL
),
dkk AS (
    SELECT *, lead(x) OVER w AS nx, lead(y_first) OVER w AS ny,
           first_value(y_first) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS y0
    FROM dk WINDOW w AS (PARTITION BY session_id, comp_driver ORDER BY x)
),
dfirst AS (SELECT DISTINCT session_id, comp_driver, y0 FROM dkk),
bounds AS (
    SELECT f.session_id, f.comp_driver, s.corner_order, s.label, 0 AS edge, s.seg_start AS at, f.y0
    FROM dfirst f JOIN segments s ON s.session_id = f.session_id
    UNION ALL
    SELECT f.session_id, f.comp_driver, s.corner_order, s.label, 1, s.seg_end, f.y0
    FROM dfirst f JOIN segments s ON s.session_id = f.session_id
),
at_bounds AS (
    SELECT b.*, CASE WHEN k.x IS NULL THEN b.y0 WHEN k.nx IS NULL THEN k.y_last
                     ELSE k.y_last + (b.at - k.x) / (k.nx - k.x) * (k.ny - k.y_last) END AS d
    FROM bounds b
    ASOF LEFT JOIN dkk k ON k.session_id = b.session_id AND k.comp_driver = b.comp_driver
                        AND b.at >= k.x
),
losses AS (
    SELECT session_id, comp_driver, corner_order, label,
           max(d) FILTER (WHERE edge = 1) - max(d) FILTER (WHERE edge = 0) AS time_lost_ms
    FROM at_bounds GROUP BY ALL
),
loss AS (
    SELECT *, sum(time_lost_ms) OVER (PARTITION BY session_id, comp_driver ORDER BY corner_order
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_ms
    FROM losses
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, comp_driver
                                 ORDER BY time_lost_ms DESC, corner_order) AS w_rank,
           row_number() OVER (PARTITION BY session_id, comp_driver
                              ORDER BY time_lost_ms, corner_order) AS b_rank,
           sum(time_lost_ms) OVER (PARTITION BY session_id, comp_driver) AS net_ms
    FROM loss
),
summary AS (
    SELECT session_id, comp_driver, 'worst' AS kind, w_rank AS rank, label, time_lost_ms, net_ms
    FROM ranked WHERE w_rank <= 5
    UNION ALL
    SELECT session_id, comp_driver, 'best', b_rank, label, time_lost_ms, net_ms
    FROM ranked WHERE b_rank <= 2
)
, totals AS (SELECT session_id, comp_driver, count(*) AS corners, sum(time_lost_ms) AS net_ms
             FROM loss GROUP BY ALL)
SELECT t.session_id, t.comp_driver, p.ref_driver, p.ref_lap, p.comp_lap, t.corners, t.net_ms,
       w.label AS worst_corner, b.label AS best_corner
FROM totals t
JOIN pairs p ON p.session_id = t.session_id AND p.comp_driver = t.comp_driver
LEFT JOIN summary w ON w.session_id = t.session_id AND w.comp_driver = t.comp_driver
                   AND w.kind = 'worst' AND w.rank = 1
LEFT JOIN summary b ON b.session_id = t.session_id AND b.comp_driver = t.comp_driver
                   AND b.kind = 'best' AND b.rank = 1
