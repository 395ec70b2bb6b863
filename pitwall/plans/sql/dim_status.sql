-- Finishing-status dimension with its status group.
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
