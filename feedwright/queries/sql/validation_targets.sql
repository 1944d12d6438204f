SELECT DISTINCT r.unique_id, t.tableid, g.stage_db, g.final_db, t.dataset,
    if(t.table_name = r.raw_table, 'curated', 'raw') AS matched_on, r.destination_path,
    upper(r.delimiter) AS request_delimiter, w.declared_width, w.last_position
FROM requests r
JOIN dataset_catalog c ON c.sourceid = r.dataset_id
JOIN tabs t ON t.dataset = upper(trim(c.dataset, ' ')) AND r.raw_table IN (t.table_name, t.raw_table)
JOIN regs g ON g.tableid = t.tableid
JOIN widths w ON w.tableid = t.tableid AND w.file_columns > 0
QUALIFY matched_on = min(matched_on) OVER (PARTITION BY r.unique_id)
