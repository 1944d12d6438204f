WITH different AS (
    SELECT tableid, unique_id, line, count(*) AS copies, count(DISTINCT file_id) AS holders,
        min(unique_id) OVER (PARTITION BY tableid, line) AS first_request
    FROM records WHERE trim(line, ' ') <> '' GROUP BY tableid, unique_id, line
)
SELECT tableid, folder, coalesce(sum(copies), 0)::BIGINT AS records, count(line) AS distinct_records,
    count(*) FILTER (copies > 1) AS repeated_records, count(*) FILTER (holders > 1) AS in_several_files,
    count(*) FILTER (first_request < unique_id) AS seen_before
FROM deliveries LEFT JOIN different USING (tableid, unique_id) GROUP BY ALL
