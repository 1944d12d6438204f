SELECT feed, file_id, name AS leaf, count(*) AS bad_values, min(record_offset + first_byte) AS first_offset,
    arg_min(nibbles, record_no) AS first_hex
FROM host_values WHERE value IS NULL AND NOT redefines GROUP BY ALL
