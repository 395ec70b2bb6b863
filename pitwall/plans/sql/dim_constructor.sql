-- Constructor dimension.
WITH c AS (
    WITH valid AS (
        SELECT * FROM feed_pages WHERE collection = 'constructors' AND json_valid(body)
    ),
    copies AS (
        SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
    ),
    cur AS (
        SELECT * FROM copies
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
    ),
    items AS (
        SELECT series, unnest(json_extract(body, '$.MRData.ConstructorTable.Constructors[*]')) AS i FROM cur
    )
    SELECT series,
           i->>'constructorId' AS constructor_id,
           i->>'name' AS name,
           i->>'nationality' AS nationality,
           i->>'url' AS url
    FROM items
)
SELECT series, constructor_id, name AS constructor_name, nationality, url AS wikipedia_url FROM c
