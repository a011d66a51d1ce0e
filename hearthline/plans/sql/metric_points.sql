SELECT stage_id, field_name, table_name AS measurement, timezone('UTC', local_ts - INTERVAL 330 MINUTE) AS point_time,
    site_id::VARCHAR AS site_tag, nullif(row_key, '') AS key_tag, amount
FROM (SELECT DISTINCT * EXCLUDE (payload), unnest(payload, recursive := true) FROM staged_rows)
WHERE NOT is_delete AND local_ts IS NOT NULL AND amount IS NOT NULL
