-- Statuses in order, runs, and the latest measurements and results.
statuses AS (
    SELECT *, row_number() OVER (PARTITION BY refid ORDER BY rec_insert_date,
        CASE status WHEN 'Received' THEN 0 WHEN 'Started' THEN 1 WHEN 'DI Started' THEN 2 ELSE 3 END, status) AS place,
        status = 'Completed' OR status LIKE 'Failed%' AS is_end
    FROM (SELECT DISTINCT refid, status, rec_insert_date FROM request_status WHERE refid IS NOT NULL)
),
outcomes AS (
    SELECT * FROM statuses WHERE status <> 'Received' QUALIFY place = max(place) OVER (PARTITION BY refid)
),
runs AS (
    SELECT a.refid, a.rec_insert_date AS started_at, b.rec_insert_date AS ended_at, b.status
    FROM statuses a JOIN statuses b ON b.refid = a.refid AND b.place = a.place + 1
    WHERE a.status = 'DI Started' AND b.is_end
),
request_states AS (
    SELECT r.*, r.unique_id NOT IN (SELECT refid FROM outcomes) AS is_open,
        EXISTS (
            SELECT 1 FROM request_status s
            WHERE s.status = 'Received' AND s.refid = r.unique_id AND s.dataset_id IS NOT DISTINCT FROM r.dataset_id
                AND upper(s.table_name) IS NOT DISTINCT FROM upper(r.table_name)
        ) AS acknowledged
    FROM requests r
),
latest_values AS (
    SELECT refid, chk_type, chk_value, rec_insert_date AS measured_at FROM audit_metrics
    QUALIFY row_number() OVER (PARTITION BY refid, chk_type
        ORDER BY rec_insert_date DESC, chk_value DESC NULLS LAST) = 1
),
comparisons AS (
    SELECT p.refid, p.check_name, s.chk_value AS source_value, t.chk_value AS target_value,
        if(trim(s.chk_value, ' ') <> '' AND s.chk_value = t.chk_value, 'Success', 'Failure') AS status
    FROM (
        SELECT DISTINCT refid,
            unnest(['FILERECORDCOUNT-IMPALARECCOUNT', 'FILECOLUMNCOUNT-IMPALACOLUMNCOUNT']) AS check_name
        FROM audit_metrics
        WHERE chk_type IN ('FILERECORDCOUNT', 'IMPALARECCOUNT', 'FILECOLUMNCOUNT', 'IMPALACOLUMNCOUNT')
    ) p
    LEFT JOIN latest_values s ON s.refid = p.refid AND s.chk_type = split_part(p.check_name, '-', 1)
    LEFT JOIN latest_values t ON t.refid = p.refid AND t.chk_type = split_part(p.check_name, '-', 2)
),
stored_checks AS (
    SELECT refid, check_name, bool_or(upper(trim(status, ' ')) = 'FAILURE') AS failed
    FROM (
        SELECT * FROM check_results WHERE check_name <> 'FINALRESULT'
        QUALIFY rec_insert_date = max(rec_insert_date) OVER (PARTITION BY refid, check_name)
    ) GROUP BY refid, check_name
),
sender_counts AS (
    SELECT DISTINCT object_name, rec_insert_date AS measured_at, refid, try_cast(chk_value AS BIGINT) AS record_count
    FROM audit_metrics
    WHERE chk_type = 'SASRECORDCOUNT' AND object_name IS NOT NULL AND regexp_full_match(chk_value, ' *[0-9]{1,18} *')
)
