WITH live AS (
    SELECT *, timezone('UTC', date_time) + INTERVAL 330 MINUTE AS local_ts
    FROM stored_rows
    WHERE target_name = 'cloud'
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY site_id, table_name, row_key, if(table_name = 'hot_metal_slag_analysis', NULL, date_time)
    )
), amounts AS (
    SELECT * EXCLUDE (payload), unnest(payload, recursive := true) FROM live
), portions AS (
    SELECT *, left(field_name, -3) AS code
    FROM amounts
    WHERE table_name = 'charge_data' AND amount > 0 AND regexp_full_match(field_name, '(sinter|pellet|ore)_\d+_mt')
), assays AS (
    SELECT site_id, row_key AS code, date_time, arg_max(amount, row_id) AS fe_t
    FROM amounts
    WHERE table_name IN ('ore_chemistry', 'sinter_chemistry') AND field_name = 'fe_t' AND amount > 0
    GROUP BY ALL
), assayed AS (
    SELECT row_id, amount, fe_t, assays.date_time AS assayed_at
    FROM portions ASOF LEFT JOIN assays USING (site_id, code, date_time)
)
SELECT row_id, site_id, date_time, coalesce(sum(amount), 0) AS bearing_mt,
    coalesce(sum(amount) FILTER (fe_t IS NOT NULL), 0) AS assayed_mt, sum(amount * fe_t / 100) AS iron_mt,
    100 * iron_mt / assayed_mt AS fe_pct, min(assayed_at) AS oldest_assay
FROM live LEFT JOIN assayed USING (row_id)
WHERE table_name = 'charge_data'
GROUP BY row_id, site_id, date_time
