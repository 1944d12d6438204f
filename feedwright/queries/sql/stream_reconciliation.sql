SELECT refid, max(chk_value) FILTER (chk_type = 'FILERECORDCOUNT') AS source_value,
    max(chk_value) FILTER (chk_type = 'IMPALARECCOUNT') AS target_value,
    CASE WHEN count(*) < 2 THEN 'Waiting'
        WHEN trim(source_value, ' ') <> '' AND source_value = target_value THEN 'Success' ELSE 'Failure' END AS status,
    max(measured_at) AS measured_at
FROM latest_values WHERE chk_type IN ('FILERECORDCOUNT', 'IMPALARECCOUNT') GROUP BY refid
