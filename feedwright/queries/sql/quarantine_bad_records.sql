WITH widest AS (SELECT folder, max(file_columns) AS most FROM deliveries JOIN widths USING (tableid) GROUP BY folder),
misfits AS (
    SELECT tableid, file_id, line_no, list(name ORDER BY column_id) AS names FROM cells WHERE misfit GROUP BY ALL
)
SELECT tableid, file_id, line_no,
    CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN malformed THEN 'malformed'
        WHEN len(pieces) < file_columns THEN 'short' WHEN len(pieces) > most THEN 'long'
        WHEN names IS NOT NULL THEN 'misfit' END AS reason,
    coalesce(names, []) AS misfit_columns, line
FROM records JOIN widths USING (tableid) JOIN widest USING (folder) LEFT JOIN misfits USING (tableid, file_id, line_no)
WHERE is_current AND reason IS NOT NULL
