-- Raw qualifying results; segment times stay text.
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
