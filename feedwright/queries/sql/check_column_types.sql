SELECT tableid, folder, column_id, c.name AS column_name, count(v.line_no) AS records,
    count(v.line_no) FILTER (coalesce(text, '') = '') AS blanks, count(*) FILTER (misfit) AS misfits,
    min(field) FILTER (misfit) AS least_misfit, if(bool_or(misfit), 'Failure', 'Success') AS status
FROM deliveries JOIN cols c USING (tableid) LEFT JOIN cells v USING (tableid, folder, column_id) GROUP BY ALL
