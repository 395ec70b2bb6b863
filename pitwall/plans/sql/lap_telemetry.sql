-- Samples of every timed lap, time measured from the lap start.
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL),
c AS (SELECT DISTINCT * FROM car_samples)
SELECT l.session_id, l.driver, l.lap_number, c.session_time_ms - l.lap_start_ms AS time_ms,
       c.speed, c.throttle, c.brake, c.gear, c.x, c.y
FROM c JOIN l ON c.session_id = l.session_id AND c.driver = l.driver
 AND c.session_time_ms >= l.lap_start_ms AND c.session_time_ms < l.lap_start_ms + l.lap_time_ms
