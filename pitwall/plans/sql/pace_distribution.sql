-- Race-pace box statistics of the top ten finishers.
WITH q AS (
    WITH l AS (SELECT DISTINCT * FROM lap_times WHERE lap_time_ms IS NOT NULL)
    SELECT session_id, driver, lap_number, lap_time_ms,
           lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id) AS quick_in_session,
           lap_time_ms < 1.07 * min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS quick_for_driver
    FROM l
)
, r AS (
    SELECT DISTINCT session_id, driver,
           CASE WHEN lower(CAST(position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE position END AS p
    FROM session_results
),
ranked AS (SELECT session_id, driver,
                  row_number() OVER (PARTITION BY session_id ORDER BY p ASC NULLS LAST, driver) AS rank
           FROM r),
top AS (SELECT k.session_id, k.driver FROM ranked k JOIN timing_sessions s USING (session_id)
        WHERE s.session_type IN ('R', 'S') AND k.rank <= 10),
laps AS (SELECT q.session_id, q.driver, q.lap_time_ms / 1000.0 AS s FROM q
         JOIN top ON top.session_id = q.session_id AND top.driver = q.driver
         WHERE q.quick_in_session),
box AS (
    SELECT session_id, driver, count(*) AS laps, quantile_cont(s, 0.25) AS q1,
           quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q3
    FROM laps GROUP BY ALL HAVING count(*) >= 3
),
wh AS (
    SELECT b.session_id, b.driver,
           min(l.s) FILTER (WHERE l.s BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1))
               AS whisker_low,
           max(l.s) FILTER (WHERE l.s BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1))
               AS whisker_high,
           count(*) FILTER (WHERE NOT (l.s BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1)))
               AS outliers
    FROM box b JOIN laps l ON l.session_id = b.session_id AND l.driver = b.driver
    GROUP BY ALL
)
SELECT b.session_id,
       row_number() OVER (PARTITION BY b.session_id ORDER BY b.median, b.driver) AS pace_order,
       b.driver, b.laps, b.q1, b.median, b.q3, w.whisker_low, w.whisker_high, w.outliers
FROM box b JOIN wh w ON w.session_id = b.session_id AND w.driver = b.driver
