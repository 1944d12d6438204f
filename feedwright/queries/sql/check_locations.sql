SELECT unique_id, actual,
    piece[1] || '//' || replace(piece[3], '-landing-', '-raw-') || '/Raw/' || piece[5] || '/' || dataset || '/'
        || strftime(started_at, '%Y%m%d') || '/' || raw_table AS expected,
    if(expected = actual, 'Success', 'Failure') AS status
FROM (
    SELECT *, regexp_replace(regexp_replace(destination_path, '^s3a:', 's3:'), '/$', '') AS actual,
        string_split(actual, '/') AS piece
    FROM requests
) JOIN (
    SELECT refid AS unique_id, max(rec_insert_date) AS started_at FROM request_status
    WHERE upper(status) = 'DI STARTED' GROUP BY refid
) USING (unique_id)
