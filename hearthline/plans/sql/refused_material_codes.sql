WITH master AS (
    SELECT lower(regexp_replace(material_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS code,
        bool_or(is_active IS NOT FALSE) AS is_active
    FROM materials
    WHERE material_code IS NOT NULL
    GROUP BY code
), staged AS (
    SELECT *, lower(regexp_replace(row_key, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS code
    FROM staged_rows
    WHERE NOT is_delete AND row_key IS NOT NULL AND table_name IN (
        'fuel_chemistry', 'flux_chemistry', 'ore_chemistry', 'sinter_chemistry', 'raw_material_stock',
        'raw_material_strength_analysis'
    )
)
SELECT site_id, table_name, code AS material_code, if(is_active IS NULL, 'unknown', 'inactive') AS reason,
    count(DISTINCT stage_id) AS row_count, count(DISTINCT batch_no) AS batches
FROM staged LEFT JOIN master USING (code)
WHERE is_active IS NOT TRUE AND EXISTS (SELECT 1 FROM master WHERE is_active)
GROUP BY ALL
