SELECT tableid, file_id, found, if(found = expected, 'Success', 'Failure') AS status
FROM (
    SELECT d.tableid, f.file_id, [trim(p, ' ') FOR p IN regexp_extract_all(coalesce(line, ''), '''(.*?)''', 1)]
        AS found,
        (SELECT list(coalesce(trim(source_column_name, ' '), '') ORDER BY place) FROM cols c
            WHERE c.tableid = d.tableid) AS expected
    FROM deliveries d JOIN landing_files f ON f.folder = d.folder || 'extract/'
    LEFT JOIN numbered n ON n.file_id = f.file_id AND n.line_no = 1
)
