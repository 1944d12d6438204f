SELECT *, CASE filled WHEN 0 THEN NULL WHEN fit_int THEN 'INT' WHEN fit_bigint THEN 'BIGINT'
    WHEN fit_double THEN 'DOUBLE' WHEN fit_date THEN 'DATE' ELSE 'STRING' END AS suggested_type
FROM (
    SELECT tableid, column_id, c.name AS column_name, count(*) FILTER (text <> '') AS filled, count(as_int) AS fit_int,
        count(as_bigint) AS fit_bigint, count(as_double) AS fit_double, count(as_date) AS fit_date
    FROM deliveries d JOIN cols c USING (tableid) LEFT JOIN cells USING (tableid, folder, column_id)
    WHERE d.is_current AND c.type_name = '' GROUP BY ALL
)
