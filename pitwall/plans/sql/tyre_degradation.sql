-- Linear tyre degradation per compound and session.
WITH q AS (
    WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL)
    SELECT session_id, driver, lap_number, lap_time_ms,
           lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id) AS quick_in_session,
           lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS quick_for_driver
    FROM l
)
, laps AS (
    -- Tyre age in thousandths, so every sum below is an exact integer.
    SELECT l.session_id, l.compound, CAST(round(l.tyre_life * 1000) AS BIGINT) AS t,
           q.lap_time_ms AS y
    FROM q JOIN (SELECT DISTINCT * FROM lap_times) l
      ON l.session_id = q.session_id AND l.driver = q.driver AND l.lap_number = q.lap_number
    WHERE q.quick_in_session AND l.tyre_life IS NOT NULL
      AND l.compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
),
sums AS (
    SELECT session_id, compound, count(*) AS n,
           sum(CAST(t AS HUGEINT)) AS st, sum(CAST(y AS HUGEINT)) AS sy,
           sum(CAST(t AS HUGEINT) * t) AS stt, sum(CAST(t AS HUGEINT) * y) AS sty
    FROM laps GROUP BY ALL HAVING count(*) >= 8
),
fit AS (
    -- Least squares in exact integers: base in ms = nb / d, slope in 1/10000 s = ns / d.
    SELECT session_id, compound, n AS laps, n * stt - st * st AS d,
           sy * stt - st * sty AS nb, (n * sty - st * sy) * 10000 AS ns
    FROM sums
)
-- Half away from zero: sign * floor((2|a| + |d|) / (2|d|)).
SELECT session_id, compound, laps,
       CASE WHEN d <> 0 THEN sign(ns) * sign(d) * ((2 * abs(ns) + abs(d)) // (2 * abs(d))) / 10000.0 END
           AS slope_s_per_lap,
       CASE WHEN d <> 0 THEN sign(nb) * sign(d) * ((2 * abs(nb) + abs(d)) // (2 * abs(d))) / 1000.0 END
           AS base_lap_s
FROM fit
