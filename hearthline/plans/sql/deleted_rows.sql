WITH markers AS (
    SELECT DISTINCT unnest(['edge', 'cloud']) AS target_name, site_id, table_name, row_key,
        if(table_name = 'hot_metal_slag_analysis', 0, epoch_us(local_ts - INTERVAL 330 MINUTE)) AS key_time,
        true AS is_marked
    FROM staged_rows
    WHERE is_delete AND row_key IS NOT NULL AND key_time IS NOT NULL
), stored_keys AS (
    SELECT target_name, site_id, table_name, row_key,
        if(table_name = 'hot_metal_slag_analysis', 0, epoch_us(date_time)) AS key_time, count(*) AS copies
    FROM stored_rows
    GROUP BY ALL
)
SELECT target_name, site_id, table_name, count(is_marked) AS markers,
    coalesce(sum(copies) FILTER (is_marked), 0)::BIGINT AS deleted,
    count(*) FILTER (copies IS NULL) AS unmatched,
    coalesce(sum(copies) FILTER (is_marked IS NULL), 0)::BIGINT AS remaining
FROM stored_keys FULL JOIN markers USING (target_name, site_id, table_name, row_key, key_time)
GROUP BY ALL
