SELECT file_id, line_no::INT AS line_no, folder, file_name, line
FROM landing_files JOIN numbered USING (file_id) WHERE line_no <= 2
