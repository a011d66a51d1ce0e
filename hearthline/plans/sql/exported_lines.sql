WITH live AS (
    SELECT *, timezone('UTC', date_time) + INTERVAL 330 MINUTE AS local_ts
    FROM stored_rows
    WHERE target_name = 'cloud'
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY site_id, table_name, row_key, if(table_name = 'hot_metal_slag_analysis', NULL, date_time)
    )
)
SELECT table_name, local_ts::DATE AS export_day,
    row_number() OVER (PARTITION BY table_name, export_day ORDER BY site_id, date_time, row_key) AS line_no,
    site_id, row_key, local_ts,
    list_count([entry.amount FOR entry IN payload])::INT AS filled,
    list_sum([entry.amount FOR entry IN payload]) AS amount_sum
FROM live
