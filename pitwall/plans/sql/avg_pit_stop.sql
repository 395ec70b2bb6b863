-- Mean pit-stop duration per season and circuit.
WITH p AS (
    WITH p AS (
        WITH pit AS (
            WITH valid AS (
                SELECT * FROM feed_pages WHERE collection = 'pit_stops' AND json_valid(body)
            ),
            copies AS (
                SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
            ),
            cur AS (
                SELECT * FROM copies
                QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
            ),
            races AS (
                SELECT series, season AS page_season, round AS page_round, unnest(json_extract(body, '$.MRData.RaceTable.Races[*]')) AS race FROM cur
            ),
            items AS (
                SELECT *, unnest(json_extract(race, '$.PitStops[*]')) AS x FROM races
            )
            SELECT series,
                   page_season AS season,
                   page_round AS round,
                   x->>'driverId' AS driver_id,
                   CASE WHEN regexp_matches(x->>'stop', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'stop', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS stop,
                   CASE WHEN regexp_matches(x->>'lap', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'lap', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS lap,
                   x->>'time' AS time_of_day,
                   CASE WHEN regexp_matches(x->>'duration', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(x->>'duration', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS duration_s
            FROM items
        ),
        race_pages AS (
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
        )
        SELECT * FROM pit p
        WHERE p.season BETWEEN 2011 AND 2026 AND p.round IS NOT NULL
          AND EXISTS (SELECT 1 FROM race_pages r WHERE r.series = p.series AND r.season = p.season
                      AND r.round = p.round)
    )
    SELECT series, season AS season_year, round AS round_number, driver_id, stop AS stop_number,
           lap AS lap_number, time_of_day, duration_s AS duration_seconds
    FROM p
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
SELECT p.series, p.season_year, r.circuit_id, count(*) AS stops,
       avg(p.duration_seconds) AS avg_duration_seconds
FROM p LEFT JOIN r ON r.series = p.series AND r.season_year = p.season_year
                  AND r.round_number = p.round_number
GROUP BY p.series, p.season_year, r.circuit_id
