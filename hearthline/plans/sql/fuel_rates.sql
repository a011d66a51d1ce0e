WITH live AS (
    SELECT *, timezone('UTC', date_time) + INTERVAL 330 MINUTE AS local_ts
    FROM stored_rows
    WHERE target_name = 'cloud'
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY site_id, table_name, row_key, if(table_name = 'hot_metal_slag_analysis', NULL, date_time)
    )
), amounts AS (
    SELECT * EXCLUDE (payload), unnest(payload, recursive := true) FROM live
), days AS (
    SELECT row_id, site_id, local_ts, year(local_ts - INTERVAL 3 MONTH) AS financial_year,
        max(amount) FILTER (field_name = 'total_hot_metal_mt') AS hot_metal,
        sum(amount) FILTER (field_name IN ('coke_1_mt', 'coke_2_mt', 'nut_coke_1_mt', 'nut_coke_2_mt')) AS coke,
        sum(amount) FILTER (field_name = 'pci_mt') AS pci
    FROM amounts
    WHERE table_name = 'dpr_data'
    GROUP BY ALL
), periods AS (
    SELECT *, unnest(['month', 'year']) AS period_kind,
        unnest([strftime(local_ts, '%Y-%m'), printf('%d-%02d', financial_year, (financial_year + 1) % 100)]) AS period_label
    FROM days
    WHERE hot_metal > 0
), rates AS (
    SELECT site_id, period_kind, period_label, count(*) AS reports, sum(hot_metal) AS hot_metal_mt,
        1000 * coalesce(sum(coke), 0) / hot_metal_mt AS coke_rate, 1000 * coalesce(sum(pci), 0) / hot_metal_mt AS pci_rate
    FROM periods
    GROUP BY site_id, period_kind, period_label
)
SELECT *, coke_rate + pci_rate AS fuel_rate,
    (rank() OVER (PARTITION BY period_kind, period_label ORDER BY round_even(round(fuel_rate * 1000, 6), 0)))::INT AS fuel_rank
FROM rates
