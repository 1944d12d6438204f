SELECT f.tableid, f.file_id, try_cast(regexp_extract(n.line, '^TRAILER\D*(\d{1,18})$', 1) AS BIGINT) AS claimed,
    f.record_count AS records,
    CASE WHEN claimed IS NULL THEN 'No trailer' WHEN claimed = f.record_count THEN 'Success' ELSE 'Failure' END
        AS status
FROM delivered_files f LEFT JOIN numbered n ON n.file_id = f.file_id AND n.line_no = f.line_count
WHERE f.file_kind <> 'xml' AND f.footer_count >= 1
