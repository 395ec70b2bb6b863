-- Season dimension with decade and era.
WITH s AS (
    WITH valid AS (
        SELECT * FROM feed_pages WHERE collection = 'seasons' AND json_valid(body)
    ),
    copies AS (
        SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
    ),
    cur AS (
        SELECT * FROM copies
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
    ),
    items AS (
        SELECT series, unnest(json_extract(body, '$.MRData.SeasonTable.Seasons[*]')) AS i FROM cur
    )
    SELECT series,
           CASE WHEN regexp_matches(i->>'season', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(i->>'season', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS season,
           i->>'url' AS url
    FROM items
)
SELECT series, season AS season_year, CAST(floor(season / 10) * 10 AS BIGINT) AS decade,
       CASE WHEN season < 1980 THEN 'Early (1950–1979)' WHEN season < 2000 THEN 'Turbo & V10 (1980–1999)'
            WHEN season < 2014 THEN 'V8/V10 modern (2000–2013)' ELSE 'Hybrid era (2014–)' END AS era, url AS wikipedia_url
FROM s
