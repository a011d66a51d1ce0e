WITH live AS (
    SELECT *, timezone('UTC', date_time) + INTERVAL 330 MINUTE AS local_ts
    FROM stored_rows
    WHERE target_name = 'cloud'
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY site_id, table_name, row_key, if(table_name = 'hot_metal_slag_analysis', NULL, date_time)
    )
), amounts AS (
    SELECT * EXCLUDE (payload), unnest(payload, recursive := true) FROM live
), totals AS (
    SELECT site_id, local_ts::DATE AS report_day, field_name,
        sum(amount::DECIMAL(24, 9)) FILTER (table_name = 'charge_data') AS charged,
        sum(amount::DECIMAL(24, 9)) FILTER (table_name = 'dpr_data') AS reported
    FROM amounts
    WHERE regexp_full_match(field_name, '(sinter|pellet|ore|flux|coke|nut_coke)_\d+_mt')
    GROUP BY ALL
)
SELECT site_id, report_day, field_name, charged::DOUBLE AS charged_mt, reported::DOUBLE AS reported_mt,
    if(reported > 0, charged_mt / reported_mt, NULL) AS ratio,
    CASE
        WHEN charged IS NULL THEN 'no_charges'
        WHEN ratio IS NULL THEN 'no_report'
        WHEN charged * 20 BETWEEN reported * 19 AND reported * 21 THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM totals
WHERE coalesce(charged, reported) IS NOT NULL
