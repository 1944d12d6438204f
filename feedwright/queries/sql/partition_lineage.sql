SELECT final_db, table_name, data_year, dataset AS data_source, tableid, unique_id, file_id, record_count
FROM surviving_partitions JOIN delivered_files USING (table_name, dataset) WHERE is_current
