SELECT tableid, file_id, line_count, record_count FROM delivered_files
