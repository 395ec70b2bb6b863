-- Era and status-group values outside their allowed sets.
WITH dim_season AS (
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
),
dim_status AS (
    WITH st AS (
        WITH valid AS (
            SELECT * FROM feed_pages WHERE collection = 'status' AND json_valid(body)
        ),
        copies AS (
            SELECT DISTINCT ON (series, collection, season, round, page_offset, batch_id) * FROM valid
        ),
        cur AS (
            SELECT * FROM copies
            QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, collection, season)
        ),
        items AS (
            SELECT series, unnest(json_extract(body, '$.MRData.StatusTable.Status[*]')) AS i FROM cur
        )
        SELECT series,
               CASE WHEN regexp_matches(i->>'statusId', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(i->>'statusId', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS status_id,
               i->>'status' AS status,
               CASE WHEN regexp_matches(i->>'count', '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(i->>'count', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS count
        FROM items
    )
    SELECT st.series, st.status_id, st.status AS status_text, st.count AS occurrence_count,
           CASE WHEN st.status LIKE '+%Lap%' THEN 'Lapped' ELSE coalesce(g.status_group, 'Other') END
               AS status_group
    FROM st LEFT JOIN status_groups g ON g.status = st.status
)
SELECT 'dim_season' AS table_name, 'era' AS column_name, era AS value, count(*) AS rows
FROM dim_season
WHERE era IS NOT NULL AND era NOT IN ('Early (1950–1979)', 'Turbo & V10 (1980–1999)',
                                      'V8/V10 modern (2000–2013)', 'Hybrid era (2014–)')
GROUP BY era
UNION ALL
SELECT 'dim_status', 'status_group', status_group, count(*)
FROM dim_status
WHERE status_group IS NOT NULL AND status_group NOT IN ('Finished', 'Lapped', 'Collision',
    'Mechanical', 'Disqualified', 'Did Not Start', 'Not Classified', 'Other')
GROUP BY status_group
