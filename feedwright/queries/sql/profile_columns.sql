SELECT tableid, column_id, c.name AS column_name, count(v.line_no) - count(value) AS null_values,
    count(DISTINCT value) AS distinct_values, min(number) AS min_number, max(number) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time,
    (max(length(field)) FILTER (c.type_name IN ('', 'STRING')))::INT AS max_length
FROM deliveries d JOIN cols c USING (tableid) LEFT JOIN cells v USING (tableid, folder, column_id)
WHERE d.is_current GROUP BY ALL
