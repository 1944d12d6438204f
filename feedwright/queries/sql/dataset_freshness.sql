SELECT sourceid, last_load, (DATE '2025-01-01' - last_load::DATE)::INT AS age_days,
    CASE lower(trim(update_frequency, ' ')) WHEN 'weekly' THEN 7 WHEN 'monthly' THEN 31 WHEN 'quarterly' THEN 92 END
        AS allowed_days,
    CASE WHEN last_load IS NULL THEN 'never loaded' WHEN allowed_days IS NULL THEN 'unscheduled'
        WHEN age_days > allowed_days THEN 'overdue' ELSE 'fresh' END AS state
FROM dataset_catalog LEFT JOIN (
    SELECT sourceid, max(ingestion_ts) AS last_load FROM dataset_loads WHERE ingestion_ts < '2025-01-01' GROUP BY ALL
) USING (sourceid)
