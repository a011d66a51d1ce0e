WITH judged AS (
    SELECT DISTINCT *, CASE
        WHEN row_key IS NULL OR local_ts IS NULL AND table_name != 'hot_metal_slag_analysis' THEN 'no_key'
        WHEN list_count([entry.amount FOR entry IN payload]) > 0 THEN 'ready'
        WHEN table_name = 'hot_metal_slag_analysis' AND local_ts IS NOT NULL THEN 'ready'
        ELSE 'empty'
    END AS outcome
    FROM staged_rows
    WHERE NOT is_delete
), fields AS (
    SELECT stage_id, unnest(payload, recursive := true) FROM judged WHERE outcome = 'ready'
)
SELECT stage_id, coalesce(field_name, '') AS field_name, outcome, site_id, table_name, row_key,
    timezone('UTC', local_ts - INTERVAL 330 MINUTE) AS date_time,
    if(amount > 0 OR table_name = 'raw_material_strength_analysis', amount, NULL) AS amount
FROM judged LEFT JOIN fields USING (stage_id)
