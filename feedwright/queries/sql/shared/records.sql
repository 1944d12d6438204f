-- From lines to records, pieces, fields and values.
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_pos) AS line_no,
        count(*) OVER (PARTITION BY file_id) AS line_count
    FROM landing_lines
),
files AS (
    SELECT f.*, (SELECT count(*) FROM landing_lines l WHERE l.file_id = f.file_id) AS line_count FROM landing_files f
),
read_lines AS (
    SELECT d.tableid, d.unique_id, d.folder, d.table_name, d.dataset, d.file_kind, d.header_count, d.is_delivery,
        d.is_current, n.*, n.line_no > d.header_count AND n.line_no <= n.line_count - d.footer_count AS is_record,
        CASE WHEN d.file_kind <> 'delimited' THEN NULL
            WHEN NOT contains(n.line, '"') THEN string_split(n.line, d.separator)
            ELSE [CASE WHEN p LIKE '"%"' THEN regexp_replace(p[2:-2], '\\(["\\])', '\1', 'g') ELSE p END
                FOR p IN regexp_extract_all(n.line || d.separator,
                    '("(?:[^"\\]|\\.)*"|.*?)' || regexp_escape(d.separator), 1)] END AS pieces,
        d.file_kind = 'xml' AND NOT (
            regexp_full_match(n.line,
                ' *<row>( *<\w+/>| *<\w+>([^<&]|&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)*</\w+>)* *</row> *')
            AND regexp_extract_all(n.line, '<(\w+)>', 1)[2:] = regexp_extract_all(n.line, '</(\w+)>', 1)[:-2]
        ) AS malformed
    FROM readings d JOIN landing_files f USING (folder) JOIN numbered n USING (file_id)
),
read_files AS (
    SELECT d.*, f.file_id, f.modified_at, f.line_count, w.declared_width,
        greatest(f.line_count - d.header_count - d.footer_count, 0) AS record_count,
        CASE WHEN d.file_kind = 'delimited' THEN len(l.pieces)
            WHEN d.file_kind = 'fixed' AND length(l.line) >= w.last_start THEN w.declared_width
            WHEN d.file_kind = 'fixed' AND l.line IS NOT NULL THEN 0 END AS file_width
    FROM readings d JOIN files f USING (folder) JOIN widths w USING (tableid)
    LEFT JOIN (SELECT * FROM read_lines WHERE line_no = 1) l USING (tableid, unique_id, file_id)
),
read_fields AS (
    SELECT l.* EXCLUDE (line, pieces), c.column_id, c.name, c.type_name, c.pattern, nullif(CASE
        WHEN l.file_kind = 'delimited' THEN l.pieces[c.place]
        WHEN l.file_kind = 'fixed' AND c.is_range THEN trim(l.line[c.first_char:c.last_char], ' ')
        WHEN l.file_kind = 'xml' AND NOT l.malformed THEN trim(array_to_string([CASE
            WHEN p LIKE '&#x%' THEN chr(('0' || p[3:-2])::INT) WHEN p LIKE '&#%' THEN chr(p[3:-2]::INT)
            WHEN p = '&amp;' THEN '&' WHEN p = '&lt;' THEN '<' WHEN p = '&gt;' THEN '>' WHEN p = '&quot;' THEN '"'
            WHEN p = '&apos;' THEN '''' ELSE p END
            FOR p IN regexp_extract_all(split_part(split_part(l.line, '<' || c.name || '>', 2), '<', 1),
                '&[^;]*;|[^&]+')
        ], ''), ' ') END, '') AS field
    FROM read_lines l JOIN cols c USING (tableid) WHERE l.is_record
),
read_cells AS (
    SELECT *,
        CASE WHEN type_name = 'INT' THEN as_int WHEN type_name = 'BIGINT' THEN as_bigint
            WHEN type_name = 'DOUBLE' THEN as_double WHEN type_name = 'DECIMAL(12,2)' THEN as_decimal
            WHEN type_name = 'DECIMAL(9,2)' AND abs(as_decimal) < 1e7 THEN as_decimal END::DOUBLE AS number,
        CASE type_name WHEN 'DATE' THEN as_date WHEN 'TIMESTAMP' THEN as_timestamp END AS moment,
        CASE WHEN type_name IN ('', 'STRING') THEN field WHEN type_name = 'BIGINT' THEN as_bigint::VARCHAR
            ELSE coalesce((number + 0)::VARCHAR, moment::VARCHAR) END AS value,
        coalesce(text, '') <> '' AND value IS NULL AS misfit
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS INT) END AS as_int,
            CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END AS as_bigint,
            CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END AS as_double,
            CASE WHEN as_double IS NOT NULL THEN try_cast(text AS DECIMAL(12, 2)) END AS as_decimal,
            CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END AS as_date,
            CASE WHEN pattern = 'yyyy-MM-dd' THEN as_date::TIMESTAMP
                WHEN pattern = 'yyyyMMdd' AND regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
                WHEN pattern = 'M/d/yyyy' AND regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                    THEN try_strptime(text, '%m/%d/%Y')
                WHEN pattern = 'yyMMdd' AND regexp_matches(text, '^\d{6}')
                    THEN try_strptime(if(text[:2] <= '37', '20', '19') || text[:6], '%Y%m%d')
                WHEN pattern = 'yyyy-MM-dd HH:mm:ss.SSS'
                    AND regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
                    THEN try_strptime(text[:19], '%Y-%m-%d %H:%M:%S') END AS as_timestamp
        FROM (SELECT *, trim(field, ' ') AS text FROM read_fields)
    )
),
delivered_files AS (SELECT * FROM read_files WHERE is_delivery),
records AS (SELECT * FROM read_lines WHERE is_delivery AND is_record),
cells AS (SELECT * FROM read_cells WHERE is_delivery)
