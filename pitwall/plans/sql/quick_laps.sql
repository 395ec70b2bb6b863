-- Timed laps flagged quick against 107% of the session best and of the driver's best.
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL)
SELECT session_id, driver, lap_number, lap_time_ms,
       lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id) AS quick_in_session,
       lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS quick_for_driver
FROM l
