WITH live AS (
    SELECT * FROM stored_rows
    WHERE target_name = 'cloud'
        AND table_name IN ('fuel_chemistry', 'flux_chemistry', 'ore_chemistry', 'sinter_chemistry')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY site_id, table_name, row_key, date_time)
), wide AS (
    SELECT site_id, date_time, replace(row_key, '_', ' ') || ' ' || entry.field_name AS header, entry.amount
    FROM (SELECT *, unnest(payload) AS entry FROM live)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY site_id, date_time, header)
), categories AS (
    SELECT unnest([material_code, offline_code]) AS code, table_name FROM sheet_specs WHERE feed = 'rm'
)
SELECT site_id, date_time, code AS material_code, substr(header, length(code) + 2) AS property, table_name, amount
FROM wide JOIN categories ON starts_with(header, replace(code, '_', ' ') || ' ')
WHERE amount IS NOT NULL
  AND lower(code) IN (SELECT lower(trim(material_code)) FROM materials WHERE is_active IS NOT FALSE)
