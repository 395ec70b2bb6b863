-- Circuit dimension with coordinates.
WITH c AS (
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
SELECT series, circuit_id, circuit_name, locality, country, lat AS latitude, lng AS longitude,
       url AS wikipedia_url
FROM c
