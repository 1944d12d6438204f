SELECT tableid, file_id, line_no - header_count AS record_no, line FROM records
