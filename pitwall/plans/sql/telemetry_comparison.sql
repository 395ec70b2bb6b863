-- Both laps of every compare pair by distance.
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
)
SELECT p.session_id, p.comp_driver, 'ref' AS side, d.driver, d.lap_number, d.time_ms, d.distance,
       d.speed, d.throttle, d.brake, d.gear, p.ref_time_ms - p.comp_time_ms AS lap_gap_ms
FROM pairs p JOIN dist d ON d.session_id = p.session_id AND d.driver = p.ref_driver
                        AND d.lap_number = p.ref_lap
UNION ALL
SELECT p.session_id, p.comp_driver, 'comp', d.driver, d.lap_number, d.time_ms, d.distance,
       d.speed, d.throttle, d.brake, d.gear, p.ref_time_ms - p.comp_time_ms
FROM pairs p JOIN dist d ON d.session_id = p.session_id AND d.driver = p.comp_driver
                        AND d.lap_number = p.comp_lap
