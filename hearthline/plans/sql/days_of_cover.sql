WITH live AS (
    SELECT *, timezone('UTC', date_time) + INTERVAL 330 MINUTE AS local_ts
    FROM stored_rows
    WHERE target_name = 'cloud'
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY site_id, table_name, row_key, if(table_name = 'hot_metal_slag_analysis', NULL, date_time)
    )
), amounts AS (
    SELECT * EXCLUDE (payload), unnest(payload, recursive := true) FROM live
), stock AS (
    SELECT site_id, row_key AS material_code, date_time, local_ts::DATE AS stock_day, amount AS stock_mt
    FROM amounts
    WHERE table_name = 'raw_material_stock' AND field_name = 'stock_mt' AND amount IS NOT NULL
), charged AS (
    SELECT live.site_id, live.local_ts::DATE AS charge_day, field_name, sum(amount::DECIMAL(24, 9)) AS tonnes
    FROM live LEFT JOIN amounts USING (row_id)
    WHERE live.table_name = 'charge_data'
    GROUP BY ALL
)
SELECT stock.site_id, material_code, date_time, stock_mt, count(DISTINCT charge_day)::INT AS charge_days,
    coalesce(sum(tonnes) FILTER (field_name = material_code || '_mt'), 0)::DOUBLE AS used_mt,
    if(used_mt > 0, stock_mt / (used_mt / charge_days), NULL) AS cover_days
FROM stock LEFT JOIN charged ON charged.site_id = stock.site_id AND charge_day BETWEEN stock_day - 7 AND stock_day - 1
GROUP BY stock.site_id, material_code, date_time, stock_mt
