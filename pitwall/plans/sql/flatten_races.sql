-- Raw races table from the current landed races pages.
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
