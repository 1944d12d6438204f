SELECT unique_id, tableid, data_year, stage_db, final_db, table_name, load_type,
    load_type = 'INCREMENTAL' AS incremental, header_count, footer_count, file_kind, separator
FROM targets JOIN regs USING (tableid)
