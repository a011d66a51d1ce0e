WITH latest AS (
    SELECT *, if(table_name = 'hot_metal_slag_analysis', 0, epoch_us(date_time)) AS key_time
    FROM stored_rows
    QUALIFY row_id = max(row_id) OVER (PARTITION BY target_name, site_id, table_name, row_key, key_time)
), pairs AS (
    SELECT site_id, table_name, row_key, coalesce(c.date_time, e.date_time) AS date_time,
        e.date_time != c.date_time AS moved, e.row_id AS edge_row_id, c.row_id AS cloud_row_id
    FROM (FROM latest WHERE target_name = 'edge') AS e
    FULL JOIN (FROM latest WHERE target_name = 'cloud') AS c USING (site_id, table_name, row_key, key_time)
), amounts AS (
    SELECT row_id, unnest(payload, recursive := true) FROM latest
), differences AS (
    SELECT edge_row_id, e.field_name
    FROM pairs
    JOIN amounts AS e ON e.row_id = edge_row_id
    JOIN amounts AS c ON c.row_id = cloud_row_id AND c.field_name = e.field_name
    WHERE e.amount IS DISTINCT FROM c.amount
    UNION ALL
    SELECT edge_row_id, 'date_time' FROM pairs WHERE moved
), listed AS (
    SELECT edge_row_id, string_agg(field_name, ',' ORDER BY field_name) AS differing_fields FROM differences GROUP BY ALL
)
SELECT site_id, table_name, row_key, date_time,
    CASE
        WHEN cloud_row_id IS NULL THEN 'only_edge'
        WHEN edge_row_id IS NULL THEN 'only_cloud'
        WHEN differing_fields IS NOT NULL THEN 'differs'
    END AS problem,
    differing_fields, edge_row_id, cloud_row_id
FROM pairs LEFT JOIN listed USING (edge_row_id)
WHERE problem IS NOT NULL
