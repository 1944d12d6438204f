SELECT tableid, file_id, file_width::INT AS file_width, declared_width,
    if(file_width = declared_width, 'Success', 'Failure') AS status
FROM delivered_files WHERE file_width IS NOT NULL
