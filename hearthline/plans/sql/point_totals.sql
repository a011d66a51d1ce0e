WITH offered AS (
    SELECT DISTINCT stage_id, table_name AS measurement, local_ts, payload FROM staged_rows WHERE NOT is_delete
), entries AS (
    SELECT stage_id, measurement, local_ts, unnest(payload, recursive := true) FROM offered
), fields AS (
    SELECT measurement, field_name,
        count(*) FILTER (local_ts IS NOT NULL AND amount IS NOT NULL) AS written,
        count(*) FILTER (local_ts IS NOT NULL AND amount IS NULL) AS skipped,
        count(*) FILTER (local_ts IS NULL) AS untimed
    FROM entries GROUP BY ALL
), points AS (
    SELECT DISTINCT stage_id AS point_id FROM entries WHERE local_ts IS NOT NULL AND amount IS NOT NULL
), measurements AS (
    SELECT measurement, count(point_id) AS points, count(*) - count(point_id) AS rows_dropped
    FROM offered LEFT JOIN points ON point_id = stage_id GROUP BY ALL
)
SELECT measurement, coalesce(field_name, '') AS field_name, coalesce(written, 0) AS written,
    coalesce(skipped, 0) AS skipped, coalesce(untimed, 0) AS untimed, points, rows_dropped
FROM measurements LEFT JOIN fields USING (measurement)
