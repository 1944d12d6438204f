SELECT * EXCLUDE (a, b), a AS previous_count, if(a <> b, 100.0 * (a - b) / ((a + b) / 2), 0) AS pct,
    if(a <> b, 100.0 * (a - b) / (a + b / 2), 0) AS pct_legacy, if(a <> b, 'Failure', 'Success') AS status
FROM (
    SELECT *, record_count AS b,
        lag(record_count) OVER (PARTITION BY object_name ORDER BY measured_at, refid, record_count) AS a
    FROM sender_counts
)
