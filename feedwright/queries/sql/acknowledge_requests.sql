SELECT unique_id AS refid, 'Received' AS status, TIMESTAMP '2025-01-01 12:00:00' AS rec_insert_date, dataset_id,
    upper(table_name) AS table_name
FROM request_states WHERE NOT acknowledged
