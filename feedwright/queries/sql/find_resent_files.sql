SELECT file_id, first_value(file_id) OVER (PARTITION BY folder, content ORDER BY modified_at, file_id)
    AS original_file_id, folder, len(content) AS line_count
FROM landing_files JOIN (SELECT file_id, list(line ORDER BY line_pos) AS content FROM landing_lines GROUP BY ALL)
    USING (file_id)
QUALIFY file_id <> original_file_id
