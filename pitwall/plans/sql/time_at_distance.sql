-- Every lap's time and speed on a 10-metre distance grid.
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
)
, knots AS (
    SELECT session_id, driver, lap_number, distance AS x,
           max(time_ms) AS t_last, min(time_ms) AS t_first,
           arg_max(speed, time_ms) AS s_last, arg_min(speed, time_ms) AS s_first
    FROM dist GROUP BY ALL
),
kk AS (
    SELECT *, lead(x) OVER w AS nx, lead(t_first) OVER w AS nt, lead(s_first) OVER w AS ns,
           first_value(t_first) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS t0,
           first_value(s_first) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS s0,
           max(x) OVER (PARTITION BY session_id, driver, lap_number) AS hi
    FROM knots WINDOW w AS (PARTITION BY session_id, driver, lap_number ORDER BY x)
),
laps AS (SELECT DISTINCT session_id, driver, lap_number, t0, s0, hi FROM kk),
grid AS (
    SELECT session_id, driver, lap_number, t0, s0, CAST(i AS DOUBLE) * 10 AS distance
    FROM laps, LATERAL (SELECT unnest(range(CAST(floor(hi / 10) AS BIGINT) + 1)) AS i)
)
SELECT g.session_id, g.driver, g.lap_number, g.distance,
       CASE WHEN k.x IS NULL THEN g.t0 WHEN k.nx IS NULL THEN k.t_last
            ELSE k.t_last + (g.distance - k.x) / (k.nx - k.x) * (k.nt - k.t_last) END AS time_ms,
       CASE WHEN k.x IS NULL THEN g.s0 WHEN k.nx IS NULL THEN k.s_last
            ELSE k.s_last + (g.distance - k.x) / (k.nx - k.x) * (k.ns - k.s_last) END AS speed
FROM grid g
ASOF LEFT JOIN kk k ON k.session_id = g.session_id AND k.driver = g.driver
                   AND k.lap_number = g.lap_number AND g.distance >= k.x
