-- Each driver's fastest timed lap per session, lowest lap number on ties.
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL)
SELECT session_id, driver, lap_number, lap_time_ms, sector1_ms, sector2_ms, sector3_ms,
       compound, tyre_life
FROM l
QUALIFY row_number() OVER (PARTITION BY session_id, driver ORDER BY lap_time_ms, lap_number) = 1
