-- Driver dimension with full name and typed birth date.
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
