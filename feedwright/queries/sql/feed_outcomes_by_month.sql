SELECT dataset, raw_table, date_trunc('month', first_seen)::DATE AS month, count(*) AS requests,
    count(*) FILTER (status = 'Completed') AS completed, count(*) FILTER (status LIKE 'Failed%') AS failed,
    count(*) FILTER (status IS NULL) AS waiting, count(*) FILTER (NOT is_end) AS unfinished,
    count(*) FILTER (starts > 1) AS retried
FROM (
    SELECT refid, min(rec_insert_date) AS first_seen, count(*) FILTER (status = 'Started') AS starts
    FROM statuses GROUP BY refid
) LEFT JOIN outcomes USING (refid) JOIN requests ON unique_id = refid GROUP BY ALL
