SELECT site_id, file_path, lower(regexp_extract(any_value(file_name), '[^.]*$')) AS extension,
    min(poll_ts) AS first_seen, max(poll_ts) AS last_seen, count(DISTINCT poll_ts) AS polls,
    count(DISTINCT [mtime, size_bytes]) AS revisions,
    arg_max_null(mtime, poll_ts) AS mtime, arg_max_null(size_bytes, poll_ts) AS size_bytes
FROM folder_listings
WHERE NOT is_dir AND regexp_matches(lower(file_name), '\.xls[xmb]?$') AND NOT starts_with(file_name, '~$')
GROUP BY site_id, file_path
