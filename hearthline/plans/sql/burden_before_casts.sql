WITH live AS (
    SELECT *, timezone('UTC', date_time) + INTERVAL 330 MINUTE AS local_ts
    FROM stored_rows
    WHERE target_name = 'cloud'
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY site_id, table_name, row_key, if(table_name = 'hot_metal_slag_analysis', NULL, date_time)
    )
), amounts AS (
    SELECT * EXCLUDE (payload), unnest(payload, recursive := true) FROM live
), casts AS (
    SELECT site_id, row_key AS cast_no, date_time, local_ts,
        [entry.amount FOR entry IN payload IF entry.field_name = 'chem_pct_si'][1] AS silicon
    FROM live
    WHERE table_name = 'hot_metal_slag_analysis'
), charges AS (
    SELECT live.row_id, live.site_id, live.local_ts, field_name, amount
    FROM live LEFT JOIN amounts ON amounts.row_id = live.row_id AND ends_with(field_name, '_mt')
    WHERE live.table_name = 'charge_data'
)
SELECT casts.site_id, cast_no, date_time, silicon, count(DISTINCT row_id) AS charges,
    coalesce(sum(amount::DECIMAL(24, 9)), 0)::DOUBLE AS burden_mt,
    coalesce(sum(amount) FILTER (regexp_matches(field_name, '^(nut_)?coke_')), 0) AS coke_mt,
    if(burden_mt > 0, coke_mt / burden_mt, NULL) AS coke_share
FROM casts LEFT JOIN charges
    ON charges.site_id = casts.site_id
    AND charges.local_ts > casts.local_ts - INTERVAL 8 HOUR AND charges.local_ts <= casts.local_ts - INTERVAL 4 HOUR
GROUP BY casts.site_id, cast_no, date_time, silicon
