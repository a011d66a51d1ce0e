SELECT stage_id, batch_no, site_id, local_ts,
    CASE
        WHEN local_ts IS NULL THEN 'no_time'
        WHEN hour(local_ts) % 4 != 3 THEN 'wrong_hour'
        WHEN local_ts != date_trunc('hour', local_ts) THEN 'not_on_hour'
    END AS reason,
    count(*) OVER (PARTITION BY batch_no, site_id) AS batch_rows
FROM (SELECT DISTINCT * FROM staged_rows WHERE table_name = 'sinter_chemistry' AND NOT is_delete)
QUALIFY reason IS NOT NULL
