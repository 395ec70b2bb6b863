-- Distance along each lap at every sample with a speed.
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
