WITH days AS (
    SELECT DISTINCT site_id, report_date, report_date::TIMESTAMP AS day_start, (report_date + 1)::TIMESTAMP AS day_end
    FROM workbooks
    WHERE source_name = 'charge'
), snapshots AS (
    SELECT site_id, snapshot_id, timezone('UTC', date_time) + INTERVAL 330 MINUTE AS saved_at,
        lead(saved_at) OVER (PARTITION BY site_id ORDER BY date_time, snapshot_id) AS replaced_at
    FROM hopper_history
)
SELECT site_id, report_date, snapshot_id, saved_at < day_start AS carried,
    greatest(saved_at, day_start) AS valid_from, least(replaced_at, day_end) AS valid_to
FROM days JOIN snapshots USING (site_id)
WHERE saved_at < day_end AND coalesce(replaced_at >= day_start, true)
