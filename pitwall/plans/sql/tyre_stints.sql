-- Stints of the top ten finishers: compound, first and last lap, laps run.
WITH r AS (
    SELECT DISTINCT session_id, driver, CASE WHEN lower(CAST(position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE position END AS p
    FROM session_results
),
ranked AS (
    SELECT session_id, driver,
           row_number() OVER (PARTITION BY session_id ORDER BY p ASC NULLS LAST, driver) AS rank
    FROM r
),
top AS (
    SELECT k.session_id, k.driver FROM ranked k JOIN timing_sessions s USING (session_id)
    WHERE s.session_type IN ('R', 'S') AND k.rank <= 10
),
l AS (SELECT DISTINCT * FROM lap_times),
strategy AS (
    SELECT l.session_id, l.driver, l.lap_number, l.stint,
           CASE WHEN compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')
                THEN compound ELSE 'UNKNOWN' END AS compound
    FROM l JOIN top ON top.session_id = l.session_id AND top.driver = l.driver
    WHERE l.compound IS NOT NULL AND l.stint IS NOT NULL
)
SELECT session_id, driver, stint, compound, min(lap_number) AS first_lap,
       max(lap_number) AS last_lap, count(*) AS laps
FROM strategy GROUP BY ALL
