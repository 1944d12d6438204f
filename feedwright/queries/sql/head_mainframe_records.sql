SELECT feed, file_id, record_no::INT AS record_no, list(value ORDER BY place) AS leaves
FROM host_values WHERE record_no <= 10 GROUP BY ALL
