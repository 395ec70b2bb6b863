-- Raw pit stops; season and round come from the request.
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
