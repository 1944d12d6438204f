WITH announced AS (
    SELECT d.tableid, d.folder,
        sum(try_cast(regexp_extract(split_part(line, ',', 2), '^ *(\d{1,18}) *$', 1) AS BIGINT))::BIGINT
            AS expected_records,
        list_sort(list_distinct(list(
            try_cast(regexp_extract(regexp_replace(split_part(line, ',', 3), '\D', '', 'g'), '^\d{1,18}$')
                AS BIGINT) - 2
        ))) AS expected_widths
    FROM deliveries d JOIN landing_files f ON f.folder = d.folder || 'control/' JOIN landing_lines USING (file_id)
    WHERE upper(trim(split_part(line, ',', 1), ' ')) = d.raw_table GROUP BY ALL
),
counted AS (SELECT tableid, folder, declared_width, sum(record_count)::BIGINT AS total
    FROM delivered_files GROUP BY ALL)
SELECT tableid, folder, expected_records, total AS records,
    if(expected_records = total, 'Success', 'Failure') AS records_status, expected_widths, declared_width,
    if(expected_widths = [declared_width], 'Success', 'Failure') AS columns_status
FROM announced JOIN counted USING (tableid, folder)
