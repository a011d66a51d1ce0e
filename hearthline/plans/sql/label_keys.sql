SELECT txt AS raw_text,
    trim(regexp_replace(lower(txt), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS spaces_key,
    trim(regexp_replace(lower(txt), '[^a-z0-9]+', ' ', 'g'), ' ') AS words_key,
    regexp_replace(lower(txt), '[^a-z0-9]+', '', 'g') AS compact_key,
    replace(upper(regexp_replace(txt, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ' ', '_') AS snake_key,
    count(*) AS occurrences
FROM sheet_cells
WHERE kind = 'text' AND txt IS NOT NULL
GROUP BY txt
