WITH schedule (table_name, window_hours, due_hours) AS (
    VALUES ('charge_data', 1, range(24)), ('hot_metal_slag_analysis', 4, [3, 7, 11, 15, 19, 23]),
        ('fuel_chemistry', 8, [0, 8, 16]), ('sinter_chemistry', 6, [0, 4, 8, 12, 16, 20])
), runs AS (
    SELECT *, date_trunc('hour', timezone('UTC', checked_at) + INTERVAL 330 MINUTE) AS local_hour,
        unnest(['edge', 'cloud']) AS target_name, unnest([edge_error, cloud_error]) AS error_text
    FROM check_runs
    WHERE is_manual
), probes AS (
    SELECT run_id, table_name, target_name, site_id, error_text, checked_at AS window_end,
        timezone('UTC', local_hour - INTERVAL 330 MINUTE - to_hours(window_hours)) AS window_start
    FROM runs JOIN schedule ON is_manual OR list_contains(due_hours, hour(local_hour))
), results AS (
    SELECT probes.*, max(date_time) AS latest,
        if(error_text IS NULL, count(*) FILTER (date_time >= window_start), NULL) AS row_count,
        CASE WHEN row_count > 0 THEN 'OK' WHEN row_count = 0 THEN 'MISSING' ELSE 'ERROR' END AS status
    FROM probes LEFT JOIN stored_rows AS found
        ON found.site_id = probes.site_id AND found.table_name = probes.table_name
        AND found.target_name = probes.target_name AND date_time <= window_end AND error_text IS NULL
    GROUP BY run_id, probes.table_name, probes.target_name, probes.site_id, error_text, window_end, window_start
)
SELECT run_id, table_name, target_name, site_id, status, window_start, window_end, row_count, latest, error_text
FROM results
QUALIFY bool_or(status != 'OK') OVER (PARTITION BY run_id, table_name)
