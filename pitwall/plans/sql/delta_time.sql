-- Time gap of each compare lap along the reference lap's distance.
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
)
SELECT * FROM delta
