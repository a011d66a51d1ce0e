WITH pairs AS (
    SELECT file_id, site_id,
        lag(file_id) OVER (PARTITION BY site_id, file_path ORDER BY fetched_at, file_id) AS previous_file_id
    FROM workbooks
    WHERE file_id IN (SELECT file_id FROM sheet_cells)
    QUALIFY previous_file_id IS NOT NULL
), cells AS (
    SELECT file_id, sheet_idx, row_no, col_no, (kind, txt, num, ts) AS content,
        coalesce(num, TRY_CAST(regexp_extract(
            txt, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1
        ) AS DOUBLE)) AS number
    FROM sheet_cells
), later AS (
    SELECT cells.* FROM cells JOIN pairs USING (file_id)
), earlier AS (
    SELECT pairs.file_id, cells.* EXCLUDE (file_id) FROM cells JOIN pairs ON cells.file_id = previous_file_id
), changes AS (
    SELECT file_id, sheet_idx, CASE
        WHEN earlier.content IS NULL THEN 'added'
        WHEN later.content IS NULL THEN 'removed'
        WHEN earlier.number = later.number AND isfinite(later.number) THEN 'retyped'
        ELSE 'overwritten'
    END AS change
    FROM later FULL JOIN earlier USING (file_id, sheet_idx, row_no, col_no)
    WHERE later.content IS DISTINCT FROM earlier.content
)
SELECT file_id, sheet_idx, site_id, previous_file_id,
    count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'removed') AS removed,
    count(*) FILTER (change = 'retyped') AS retyped, count(*) FILTER (change = 'overwritten') AS overwritten
FROM changes JOIN pairs USING (file_id)
GROUP BY ALL
