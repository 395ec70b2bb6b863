-- Rotated track map of the fastest driver's lap coloured by minisector winner.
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
),
fastest AS (
    WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL),
    q AS (
        SELECT *, lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id) AS quick
        FROM l
    ),
    best AS (SELECT session_id, driver, min(lap_time_ms) AS best_ms FROM q WHERE quick GROUP BY ALL)
    SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY best_ms, driver) AS rank,
           driver, best_ms
    FROM best
    QUALIFY rank <= 3
)
,
    fd AS (SELECT * FROM fastest),
    chosen AS (
        SELECT d.*, fd.rank AS fast_rank FROM fd
        JOIN fl ON fl.session_id = fd.session_id AND fl.driver = fd.driver
        JOIN dist d ON d.session_id = fl.session_id AND d.driver = fl.driver AND d.lap_number = fl.lap_number
    ),
    tagged AS (
        SELECT *, least(CAST(floor(distance / (max(distance) OVER (PARTITION BY session_id) / 25)) AS BIGINT),
                        24) AS minisector
        FROM chosen
    ),
    dominance AS (
        SELECT session_id, minisector, driver AS winner, mean_speed FROM (
            SELECT session_id, minisector, driver, avg(speed) AS mean_speed FROM tagged GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY session_id, minisector
                                   ORDER BY mean_speed DESC NULLS LAST, driver) = 1
    )
    , path AS (
        SELECT t.session_id, t.time_ms, t.distance, t.x, t.y, dm.winner
        FROM tagged t LEFT JOIN dominance dm ON dm.session_id = t.session_id AND dm.minisector = t.minisector
        WHERE t.fast_rank = 1
    ),
    filled AS (
        SELECT p.*, coalesce(
                   last_value(winner IGNORE NULLS) OVER (PARTITION BY p.session_id ORDER BY time_ms
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                   first_value(winner IGNORE NULLS) OVER (PARTITION BY p.session_id ORDER BY time_ms
                       ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS w,
               radians(s.rotation) AS th
        FROM path p JOIN timing_sessions s ON s.session_id = p.session_id
    ),
    rot AS (
        SELECT session_id, time_ms, distance, w AS winner,
               CASE WHEN th IS NULL THEN x ELSE x * cos(th) - y * sin(th) END AS x_rot,
               CASE WHEN th IS NULL THEN y ELSE x * sin(th) + y * cos(th) END AS y_rot
        FROM filled
    )
    SELECT *, lead(x_rot) OVER (PARTITION BY session_id ORDER BY time_ms) AS next_x,
           lead(y_rot) OVER (PARTITION BY session_id ORDER BY time_ms) AS next_y
    FROM rot
