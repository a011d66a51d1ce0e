WITH target_tables AS (
    SELECT DISTINCT target_name, table_name, true AS has_table FROM stored_rows
), target_columns AS (
    SELECT DISTINCT target_name, table_name, unnest(payload).field_name AS field_name, true AS is_column FROM stored_rows
), staged AS (
    SELECT DISTINCT *, unnest(['edge', 'cloud']) AS target_name FROM staged_rows WHERE NOT is_delete
), fields AS (
    SELECT * EXCLUDE (payload), unnest(list_append(payload, NULL), recursive := true) FROM staged
)
SELECT target_name, batch_no, site_id, table_name,
    CASE
        WHEN count(has_table) = 0 THEN 'unknown_table'
        WHEN count(field_name) > count(is_column) THEN 'trimmed'
        ELSE 'complete'
    END AS outcome,
    coalesce(string_agg(DISTINCT field_name, ',' ORDER BY field_name) FILTER (is_column), '') AS kept_fields,
    coalesce(string_agg(DISTINCT field_name, ',' ORDER BY field_name) FILTER (is_column IS NULL), '') AS dropped_fields,
    count(amount) FILTER (is_column IS NULL) AS lost_values
FROM fields
LEFT JOIN target_tables USING (target_name, table_name)
LEFT JOIN target_columns USING (target_name, table_name, field_name)
GROUP BY target_name, batch_no, site_id, table_name
