WITH snapshots AS (
    SELECT site_id, date_time, list_value(*COLUMNS('hopper_\d\d')) AS hoppers
    FROM hopper_history
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY site_id, date_time)
), slots AS (
    SELECT site_id, date_time, hopper_no::INT AS hopper_no,
        nullif(lower(regexp_replace(hoppers[hopper_no], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS code
    FROM (SELECT *, unnest(range(1, 20)) AS hopper_no FROM snapshots)
), streaks AS (
    SELECT *, lead(date_time) OVER hopper AS next_time,
        row_number() OVER hopper - row_number() OVER (PARTITION BY site_id, hopper_no, code ORDER BY date_time) AS streak
    FROM slots
    WINDOW hopper AS (PARTITION BY site_id, hopper_no ORDER BY date_time)
)
SELECT site_id, hopper_no, min(date_time) AS valid_from, code AS hopper_code,
    arg_max_null(next_time, date_time) AS valid_to, count(*) AS snapshots
FROM streaks
WHERE code IS NOT NULL
GROUP BY site_id, hopper_no, code, streak
