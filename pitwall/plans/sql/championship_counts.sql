-- Driver titles per nationality.
WITH s AS (
    WITH s AS (
        WITH valid AS (
            SELECT * FROM feed_pages WHERE collection = 'driver_standings' AND json_valid(body)
        ),
        copies AS (
            SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
        ),
        cur AS (
            SELECT * FROM copies
            QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
        ),
        lists AS (
            SELECT series, season, unnest(json_extract(body, '$.MRData.StandingsTable.StandingsLists[*]')) AS l FROM cur
        ),
        items AS (
            SELECT *, unnest(json_extract(l, '$.DriverStandings[*]')) AS x FROM lists
        )
        SELECT series,
               season AS season,
               CASE WHEN regexp_matches(l->>'round', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(l->>'round', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS round,
               x->'Driver'->>'driverId' AS driver_id,
               json_extract_string(x, '$.Constructors[#-1].constructorId') AS constructor_id,
               CASE WHEN regexp_matches(x->>'position', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'position', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS position,
               CASE WHEN regexp_matches(x->>'points', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(x->>'points', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS points,
               CASE WHEN regexp_matches(x->>'wins', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'wins', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS wins
        FROM items
    )
    SELECT series, season AS season_year, driver_id, constructor_id, round AS final_round,
           position AS championship_position, points, wins, position = 1 AS is_champion
    FROM s
),
d AS (
    WITH d AS (
        WITH valid AS (
            SELECT * FROM feed_pages WHERE collection = 'drivers' AND json_valid(body)
        ),
        copies AS (
            SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
        ),
        cur AS (
            SELECT * FROM copies
            QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
        ),
        items AS (
            SELECT series, unnest(json_extract(body, '$.MRData.DriverTable.Drivers[*]')) AS i FROM cur
        )
        SELECT series,
               i->>'driverId' AS driver_id,
               CASE WHEN regexp_matches(i->>'permanentNumber', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(i->>'permanentNumber', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS permanent_number,
               i->>'code' AS code,
               i->>'givenName' AS given_name,
               i->>'familyName' AS family_name,
               i->>'dateOfBirth' AS date_of_birth,
               i->>'nationality' AS nationality,
               i->>'url' AS url
        FROM items
    )
    SELECT series, driver_id, code AS driver_code,
           CASE WHEN given_name IS NULL OR family_name IS NULL THEN NULL
                ELSE given_name || ' ' || family_name END AS full_name,
           given_name, family_name, CASE WHEN regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
           nationality, permanent_number, url AS wikipedia_url
    FROM d
)
SELECT d.series, d.nationality, count(s.driver_id) FILTER (WHERE s.is_champion) AS championships
FROM d LEFT JOIN s ON s.series = d.series AND s.driver_id = d.driver_id
GROUP BY d.series, d.nationality
