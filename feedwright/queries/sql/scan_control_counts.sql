SELECT file_id, line_no, unnest(['SASRECORDCOUNT', 'SASCOLUMNCOUNT']) AS chk_type,
    upper(trim(split_part(line, ',', 1), ' ')) AS table_name,
    unnest([
        try_cast(regexp_extract(split_part(line, ',', 2), '^ *(\d{1,18}) *$', 1) AS BIGINT),
        try_cast(regexp_extract(regexp_replace(split_part(line, ',', 3), '\D', '', 'g'), '^\d{1,18}$') AS BIGINT) - 2
    ]) AS chk_value
FROM landing_files JOIN numbered USING (file_id)
WHERE folder LIKE '%/control/' AND trim(split_part(line, ',', 1), ' ') <> ''
