SELECT c_custkey,
    CASE WHEN abs(c_custkey) < 1000000000000000000 AND c_nationkey BETWEEN -32768 AND 32767
        AND regexp_full_match(name, '[\x00-\xff]{0,25}') AND regexp_full_match(segment, '[\x00-\xff]{0,10}')
    THEN regexp_replace(digits[:17], '(.)', 'F\1', 'g') || if(c_custkey < 0, 'D', 'C') || digits[18]
        || array_to_string([printf('%02X', list_position(points, unicode(c)) - 1)
            FOR c IN split(rpad(name, 25, ' '), '')], '')
        || printf('%04X', c_nationkey & 65535)
        || lpad((abs(balance) * 100)::BIGINT::VARCHAR, 11, '0') || if(balance < 0, 'D', 'C')
        || array_to_string([printf('%02X', list_position(points, unicode(c)) - 1)
            FOR c IN split(rpad(segment, 10, ' '), '')], '')
    END AS record_hex
FROM (
    SELECT *, (SELECT points FROM code_page) AS points, coalesce(c_name, '') AS name,
        coalesce(c_mktsegment, '') AS segment, lpad(abs(c_custkey)::VARCHAR, 18, '0') AS digits,
        try_cast(c_acctbal::VARCHAR AS DECIMAL(11, 2)) AS balance
    FROM customer
)
