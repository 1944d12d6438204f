SELECT file_id, record_offset, v[1] AS card_ref, v[2] AS filler2, v[3] AS cycle_text, v[4]::BIGINT AS cycle_year,
    v[5]::BIGINT AS cycle_month, v[6]::DECIMAL(9, 2) AS due_amt, v[7]::DECIMAL(9, 2) AS due_amt1,
    v[8]::DECIMAL(9, 2) AS due_amt2, v[9]::BIGINT AS points, v[10]::DECIMAL(5, 2) AS late_fee, v[11] AS filler10
FROM (
    SELECT file_id, record_offset, list(value ORDER BY place) AS v FROM host_values WHERE feed = 'HOST_BILLING'
    GROUP BY ALL
)
