-- Definitions, requests, and the deliveries that they make.
tabs AS (
    SELECT DISTINCT tableid, upper(trim(table_name, ' ')) AS table_name, upper(trim(table_dataset, ' ')) AS dataset,
        upper(trim(raw_table_name, ' ')) AS raw_table, table_delimiter, copybook,
        upper(trim(table_data_file_format, ' ')) AS file_format,
        greatest(coalesce(header_count, 1), 0) AS header_count, greatest(coalesce(footer_count, 0), 0) AS footer_count,
        coalesce(nullif(upper(trim(load_type, ' ')), ''), 'TRUNCATE_LOAD') AS load_type
    FROM table_defs
),
cols AS (
    SELECT *, row_number() OVER (PARTITION BY tableid ORDER BY column_id) AS place,
        upper(trim(column_name, ' ')) AS name, coalesce(upper(trim(column_datatype, ' ')), '') AS type_name,
        coalesce(trim(date_format, ' '), '') AS pattern,
        try_cast(regexp_extract(trim(column_position, ' '), '^([0-9]+)-[0-9]+$', 1) AS BIGINT) AS first_char,
        try_cast(regexp_extract(trim(column_position, ' '), '^[0-9]+-([0-9]+)$', 1) AS BIGINT) AS last_char,
        coalesce(first_char BETWEEN 1 AND last_char, false) AS is_range
    FROM (SELECT DISTINCT * FROM column_defs)
),
regs AS (
    SELECT DISTINCT t.tableid, r.data_year, upper(trim(r.stage_db, ' ')) AS stage_db,
        upper(trim(r.final_db, ' ')) AS final_db
    FROM tabs t JOIN dataset_tables r
        ON t.dataset = upper(trim(r.dataset, ' ')) AND t.table_name = upper(trim(r.table_name, ' '))
),
widths AS (
    SELECT w.*, c.column_position AS last_position, CASE WHEN c.is_range THEN c.first_char END AS last_start
    FROM (
        SELECT t.tableid, count(c.column_id) AS file_columns, coalesce(max(c.column_id), 0) AS declared_width
        FROM tabs t LEFT JOIN cols c ON c.tableid = t.tableid AND c.name <> 'ORACLE_ID'
        GROUP BY t.tableid
    ) w LEFT JOIN cols c ON c.tableid = w.tableid AND c.column_id = w.declared_width AND c.name <> 'ORACLE_ID'
),
requests AS (
    SELECT DISTINCT *, upper(trim(dataset_id, ' ')) AS dataset, upper(trim(table_name, ' ')) AS raw_table
    FROM load_requests
),
targets AS (
    SELECT r.unique_id, r.destination_path AS folder, t.*, t.tableid IN (SELECT tableid FROM cols) AS has_columns,
        coalesce(nullif(r.delimiter, ''), nullif(t.table_delimiter, ''), ',') AS given,
        CASE WHEN t.file_format = 'XML' THEN 'xml' WHEN upper(given) IN ('NO DELIMITER', 'NO DEMILITER') THEN 'fixed'
            ELSE 'delimited' END AS file_kind,
        CASE WHEN file_kind = 'delimited' THEN CASE upper(given) WHEN 'PIPE' THEN '|' WHEN 'COMMA' THEN ','
            WHEN 'TAB' THEN chr(9) WHEN 'SPACE' THEN ' ' WHEN 'SEMICOLON' THEN ';' ELSE given END END AS separator
    FROM requests r JOIN tabs t ON t.dataset = r.dataset AND t.raw_table = r.raw_table
    WHERE t.tableid IN (SELECT tableid FROM regs)
),
readiness AS (
    SELECT unique_id, count(tableid) AS tables_defined, count(*) FILTER (has_columns) AS tables_with_columns,
        tables_defined > 0 AND tables_defined = tables_with_columns AS ready
    FROM requests LEFT JOIN targets USING (unique_id) GROUP BY unique_id
),
-- Every way in which a folder was asked to be read for a target. The latest one is the delivery.
readings AS (
    SELECT *, unique_id = max(unique_id) OVER (PARTITION BY tableid, folder) AS is_delivery,
        unique_id = max(unique_id) OVER (PARTITION BY tableid) AS is_current
    FROM targets WHERE has_columns AND folder IN (SELECT folder FROM landing_files)
    QUALIFY unique_id = max(unique_id) OVER (PARTITION BY tableid, folder, file_kind, separator)
),
deliveries AS (SELECT * FROM readings WHERE is_delivery),
-- The partitions that are left when all current deliveries have been loaded in order.
surviving_partitions AS (
    SELECT DISTINCT final_db, table_name, data_year, dataset FROM (
        SELECT *, dense_rank() OVER (ORDER BY unique_id, tableid, data_year NULLS FIRST) AS turn
        FROM deliveries JOIN regs USING (tableid) WHERE is_current AND final_db <> ''
    ) QUALIFY turn >= max(if(load_type = 'INCREMENTAL', 0, turn)) OVER (PARTITION BY final_db, table_name)
)
