WITH all_rows AS (
    SELECT 'load_requests' AS source_table, unique_id AS refid, NULL AS dated FROM load_requests
    UNION ALL SELECT 'request_status', refid, rec_insert_date FROM request_status
    UNION ALL SELECT 'audit_metrics', refid, rec_insert_date FROM audit_metrics
    UNION ALL SELECT 'check_results', refid, rec_insert_date FROM check_results
), closed AS (
    SELECT refid, date_trunc('month', rec_insert_date)::DATE AS month FROM outcomes o
    WHERE is_end AND refid IN (SELECT unique_id FROM requests)
        AND NOT EXISTS (SELECT 1 FROM all_rows r WHERE r.refid = o.refid AND dated >= TIMESTAMP '2024-07-01')
)
SELECT source_table, month, count(*) AS row_count, count(DISTINCT refid) AS request_ids
FROM all_rows LEFT JOIN closed USING (refid) GROUP BY ALL
