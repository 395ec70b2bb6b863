-- Fastest qualifying lap per circuit.
WITH q AS (
    WITH q AS (
        WITH valid AS (
            SELECT * FROM feed_pages WHERE collection = 'qualifying' AND json_valid(body)
        ),
        copies AS (
            SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
        ),
        cur AS (
            SELECT * FROM copies
            QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
        ),
        races AS (
            SELECT series, unnest(json_extract(body, '$.MRData.RaceTable.Races[*]')) AS race FROM cur
        ),
        items AS (
            SELECT *, unnest(json_extract(race, '$.QualifyingResults[*]')) AS x FROM races
        )
        SELECT series,
               CASE WHEN regexp_matches(race->>'season', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(race->>'season', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS season,
               CASE WHEN regexp_matches(race->>'round', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(race->>'round', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS round,
               x->'Driver'->>'driverId' AS driver_id,
               x->'Constructor'->>'constructorId' AS constructor_id,
               CASE WHEN regexp_matches(x->>'position', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'position', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS position,
               x->>'Q1' AS q1,
               x->>'Q2' AS q2,
               x->>'Q3' AS q3
        FROM items
    )
    SELECT series, season AS season_year, round AS round_number, driver_id, constructor_id,
           position AS qualifying_position, q1 AS q1_time, q2 AS q2_time, q3 AS q3_time,
           CASE WHEN regexp_matches(q1, '^[0-9]+:[0-9]+([.][0-9]+)?$')
                THEN TRY_CAST(split_part(q1, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(q1, ':', 2) AS DOUBLE)
                WHEN regexp_matches(q1, '^[0-9]+([.][0-9]+)?$') THEN TRY_CAST(q1 AS DOUBLE) END AS q1_seconds, CASE WHEN regexp_matches(q2, '^[0-9]+:[0-9]+([.][0-9]+)?$')
                THEN TRY_CAST(split_part(q2, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(q2, ':', 2) AS DOUBLE)
                WHEN regexp_matches(q2, '^[0-9]+([.][0-9]+)?$') THEN TRY_CAST(q2 AS DOUBLE) END AS q2_seconds, CASE WHEN regexp_matches(q3, '^[0-9]+:[0-9]+([.][0-9]+)?$')
                THEN TRY_CAST(split_part(q3, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(q3, ':', 2) AS DOUBLE)
                WHEN regexp_matches(q3, '^[0-9]+([.][0-9]+)?$') THEN TRY_CAST(q3 AS DOUBLE) END AS q3_seconds,
           least(CASE WHEN regexp_matches(q1, '^[0-9]+:[0-9]+([.][0-9]+)?$')
                THEN TRY_CAST(split_part(q1, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(q1, ':', 2) AS DOUBLE)
                WHEN regexp_matches(q1, '^[0-9]+([.][0-9]+)?$') THEN TRY_CAST(q1 AS DOUBLE) END, CASE WHEN regexp_matches(q2, '^[0-9]+:[0-9]+([.][0-9]+)?$')
                THEN TRY_CAST(split_part(q2, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(q2, ':', 2) AS DOUBLE)
                WHEN regexp_matches(q2, '^[0-9]+([.][0-9]+)?$') THEN TRY_CAST(q2 AS DOUBLE) END, CASE WHEN regexp_matches(q3, '^[0-9]+:[0-9]+([.][0-9]+)?$')
                THEN TRY_CAST(split_part(q3, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(q3, ':', 2) AS DOUBLE)
                WHEN regexp_matches(q3, '^[0-9]+([.][0-9]+)?$') THEN TRY_CAST(q3 AS DOUBLE) END) AS best_qualifying_seconds
    FROM q
),
r AS (
    WITH r AS (
        WITH valid AS (
            SELECT * FROM feed_pages WHERE collection = 'races' AND json_valid(body)
        ),
        copies AS (
            SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
        ),
        cur AS (
            SELECT * FROM copies
            QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
        ),
        items AS (
            SELECT series, unnest(json_extract(body, '$.MRData.RaceTable.Races[*]')) AS i FROM cur
        )
        SELECT series,
               CASE WHEN regexp_matches(i->>'season', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(i->>'season', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS season,
               CASE WHEN regexp_matches(i->>'round', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(i->>'round', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS round,
               i->>'raceName' AS race_name,
               i->'Circuit'->>'circuitId' AS circuit_id,
               i->>'date' AS date,
               i->>'time' AS time,
               i->>'url' AS url
        FROM items
    ),
    c AS (
        WITH valid AS (
            SELECT * FROM feed_pages WHERE collection = 'circuits' AND json_valid(body)
        ),
        copies AS (
            SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
        ),
        cur AS (
            SELECT * FROM copies
            QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
        ),
        items AS (
            SELECT series, unnest(json_extract(body, '$.MRData.CircuitTable.Circuits[*]')) AS i FROM cur
        )
        SELECT series,
               i->>'circuitId' AS circuit_id,
               i->>'circuitName' AS circuit_name,
               i->'Location'->>'locality' AS locality,
               i->'Location'->>'country' AS country,
               CASE WHEN regexp_matches(i->'Location'->>'lat', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(i->'Location'->>'lat', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS lat,
               CASE WHEN regexp_matches(i->'Location'->>'long', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(i->'Location'->>'long', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS lng,
               i->>'url' AS url
        FROM items
    )
    SELECT r.series, r.season AS season_year, r.round AS round_number, r.race_name,
           CASE WHEN regexp_matches(r.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(r.date AS DATE) END AS race_date, r.time AS race_time_utc,
           CAST(month(CASE WHEN regexp_matches(r.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(r.date AS DATE) END) AS BIGINT) AS race_month,
           r.circuit_id, c.circuit_name, c.locality, c.country
    FROM r LEFT JOIN c ON c.series = r.series AND c.circuit_id = r.circuit_id
)
SELECT q.series, r.circuit_id, min(q.best_qualifying_seconds) AS pole_time_seconds,
       count(DISTINCT (q.season_year, q.round_number)) AS sessions
FROM q LEFT JOIN r ON r.series = q.series AND r.season_year = q.season_year
                  AND r.round_number = q.round_number
GROUP BY q.series, r.circuit_id
