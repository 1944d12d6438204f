SELECT file_id, folder, file_name, coalesce(sum(strlen(line) + 1), 0)::BIGINT AS size_bytes, count(line) = 0 AS is_empty
FROM landing_files LEFT JOIN landing_lines USING (file_id) GROUP BY ALL
