SELECT feed, file_id, length(content) // 2 AS size_bytes, record_length, size_bytes // record_length AS records,
    (size_bytes % record_length)::INT AS leftover_bytes, coalesce(bad, 0) AS bad_records,
    if(leftover_bytes = 0 AND bad_records = 0, 'Success', 'Failure') AS status
FROM host_files LEFT JOIN (
    SELECT feed, file_id, count(DISTINCT record_no) AS bad FROM host_values WHERE value IS NULL AND NOT redefines
    GROUP BY ALL
) USING (feed, file_id)
