-- Raw race results: one row per car of every race of the current result pages.
WITH valid AS (
    SELECT * FROM feed_pages WHERE collection = 'results' AND json_valid(body)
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
    SELECT *, unnest(json_extract(race, '$.Results[*]')) AS x FROM races
)
SELECT series,
       CASE WHEN regexp_matches(race->>'season', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(race->>'season', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS season,
       CASE WHEN regexp_matches(race->>'round', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(race->>'round', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS round,
       x->'Driver'->>'driverId' AS driver_id,
       x->'Constructor'->>'constructorId' AS constructor_id,
       CASE WHEN regexp_matches(x->>'number', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'number', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS car_number,
       CASE WHEN regexp_matches(x->>'grid', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'grid', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS grid,
       CASE WHEN regexp_matches(x->>'position', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'position', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS position,
       x->>'positionText' AS position_text,
       CASE WHEN regexp_matches(x->>'points', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(x->>'points', '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS points,
       CASE WHEN regexp_matches(x->>'laps', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->>'laps', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS laps,
       x->>'status' AS status,
       CASE WHEN regexp_matches(x->'Time'->>'millis', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->'Time'->>'millis', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS time_millis,
       CASE WHEN regexp_matches(x->'FastestLap'->>'rank', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->'FastestLap'->>'rank', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS fastest_lap_rank,
       CASE WHEN regexp_matches(x->'FastestLap'->>'lap', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(x->'FastestLap'->>'lap', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS fastest_lap_number,
       x->'FastestLap'->'Time'->>'time' AS fastest_lap_time
FROM items
