WITH first_targets AS (
    SELECT unique_id, table_name, final_db, data_year FROM targets JOIN regs USING (tableid)
    QUALIFY row_number() OVER (PARTITION BY unique_id
        ORDER BY tableid, data_year DESC NULLS LAST, final_db NULLS LAST) = 1
),
counts AS (
    SELECT refid, chk_type, try_cast(regexp_extract(chk_value, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS n FROM latest_values
)
SELECT r.unique_id, r.destination_path AS source_location, t.table_name, t.final_db, t.data_year,
    (SELECT n FROM counts WHERE refid = r.unique_id AND chk_type = 'IMPALARECCOUNT') AS record_count,
    (SELECT n FROM counts WHERE refid = r.unique_id AND chk_type = 'IMPALACOLUMNCOUNT') AS column_count,
    o.status, s.started_at, CASE WHEN o.is_end THEN o.rec_insert_date END AS ended_at
FROM requests r
JOIN (SELECT refid, min(rec_insert_date) AS started_at FROM statuses WHERE status = 'Started' GROUP BY refid) s
    ON s.refid = r.unique_id
JOIN outcomes o ON o.refid = r.unique_id
LEFT JOIN first_targets t ON t.unique_id = r.unique_id
