-- Champions with fewer points than the season maximum.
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
)
, m AS (SELECT series, season_year, max(points) AS max_points FROM s GROUP BY ALL)
SELECT s.series, s.season_year, s.driver_id, s.points, m.max_points
FROM s JOIN m ON m.series = s.series AND m.season_year IS NOT DISTINCT FROM s.season_year
WHERE s.is_champion AND s.points < m.max_points
