WITH batches AS (
    SELECT batch_no, site_id, table_name,
        count(DISTINCT (row_key, if(table_name = 'hot_metal_slag_analysis', NULL, local_ts))) AS key_count
    FROM (SELECT *, list_count([entry.amount FOR entry IN payload]) > 0 AS has_amount FROM staged_rows)
    WHERE NOT is_delete AND row_key IS NOT NULL AND if(
        table_name = 'hot_metal_slag_analysis', has_amount OR local_ts IS NOT NULL, has_amount AND local_ts IS NOT NULL
    )
    GROUP BY ALL
), owners AS (
    SELECT table_name, bool_or(target_name = 'edge') AS in_edge, bool_or(target_name = 'cloud') AS in_cloud
    FROM stored_rows
    GROUP BY table_name
)
SELECT batch_no, site_id, table_name,
    if(in_edge, key_count, NULL) AS edge_rows, if(in_cloud, key_count, NULL) AS cloud_rows,
    nullif(concat_ws(',', if(in_cloud, NULL, 'cloud'), if(in_edge, NULL, 'edge')), '') AS failed_targets,
    coalesce(in_edge AND in_cloud, false) AS committed
FROM batches LEFT JOIN owners USING (table_name)
