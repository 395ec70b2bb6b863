-- Order and gaps at the end of every lap of races and sprints.
WITH laps AS (
    SELECT DISTINCT l.session_id, l.driver, l.lap_number, l.lap_start_ms, l.lap_time_ms
    FROM lap_times l JOIN timing_sessions s USING (session_id)
    WHERE s.session_type IN ('R', 'S')
), ended AS (
    SELECT a.session_id, a.driver, a.lap_number,
           coalesce(b.lap_start_ms, a.lap_start_ms + a.lap_time_ms) AS lap_end_ms
    FROM laps a LEFT JOIN laps b
      ON a.session_id = b.session_id AND a.driver = b.driver AND b.lap_number = a.lap_number + 1
)
SELECT session_id, driver, lap_number, lap_end_ms,
       row_number() OVER w AS running_position,
       lap_end_ms - min(lap_end_ms) OVER (PARTITION BY session_id, lap_number) AS gap_to_leader_ms,
       lap_end_ms - lag(lap_end_ms) OVER w AS interval_ms
FROM ended WHERE lap_end_ms IS NOT NULL
WINDOW w AS (PARTITION BY session_id, lap_number ORDER BY lap_end_ms, driver)
