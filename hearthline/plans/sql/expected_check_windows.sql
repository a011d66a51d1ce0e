WITH schedule (table_name, window_hours, due_hours) AS (
    VALUES ('charge_data', 1, range(24)), ('hot_metal_slag_analysis', 4, [3, 7, 11, 15, 19, 23]),
        ('fuel_chemistry', 8, [0, 8, 16]), ('sinter_chemistry', 6, [0, 4, 8, 12, 16, 20])
), counted AS (
    SELECT site_id, date_trunc('hour', timezone('UTC', checked_at) + INTERVAL 330 MINUTE) AS local_hour, count(*) AS runs
    FROM check_runs
    WHERE NOT is_manual
    GROUP BY ALL
), all_hours AS (
    SELECT site_id, unnest(generate_series(min(local_hour), max(local_hour), INTERVAL 1 HOUR)) AS local_hour
    FROM counted
    GROUP BY site_id
)
SELECT site_id, timezone('UTC', local_hour - INTERVAL 325 MINUTE) AS due_at, table_name, window_hours,
    timezone('UTC', local_hour - INTERVAL 330 MINUTE - to_hours(window_hours)) AS window_start, coalesce(runs, 0) AS runs
FROM all_hours
LEFT JOIN counted USING (site_id, local_hour)
JOIN schedule ON list_contains(due_hours, hour(local_hour))
