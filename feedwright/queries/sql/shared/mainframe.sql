-- The two mainframe feeds, with their layouts written out by hand.
leaves (feed, place, name, first_byte, size, kind, scale, redefines) AS (VALUES
    ('HOST_ACCOUNT', 1, 'branch_id', 0, 4, 'zoned', 0, false),
    ('HOST_ACCOUNT', 2, 'acct_no', 4, 12, 'zoned', 0, false),
    ('HOST_ACCOUNT', 3, 'product_cd', 16, 3, 'text', 0, false),
    ('HOST_ACCOUNT', 4, 'holder_name', 19, 24, 'text', 0, false),
    ('HOST_ACCOUNT', 5, 'ledger_bal', 43, 7, 'packed', 2, false),
    ('HOST_ACCOUNT', 6, 'int_rate', 50, 5, 'zoned', 4, false),
    ('HOST_ACCOUNT', 7, 'od_limit', 55, 4, 'signed', 2, false),
    ('HOST_ACCOUNT', 8, 'days_idle', 59, 2, 'signed', 0, false),
    ('HOST_ACCOUNT', 9, 'open_date', 61, 5, 'packed', 0, false),
    ('HOST_ACCOUNT', 10, 'host_seq', 66, 8, 'signed', 0, false),
    ('HOST_BILLING', 1, 'card_ref', 0, 14, 'text', 0, false),
    ('HOST_BILLING', 2, 'filler2', 14, 2, 'text', 0, false),
    ('HOST_BILLING', 3, 'cycle_text', 16, 6, 'text', 0, false),
    ('HOST_BILLING', 4, 'cycle_year', 16, 4, 'zoned', 0, true),
    ('HOST_BILLING', 5, 'cycle_month', 20, 2, 'zoned', 0, true),
    ('HOST_BILLING', 6, 'due_amt', 22, 5, 'packed', 2, false),
    ('HOST_BILLING', 7, 'due_amt1', 27, 5, 'packed', 2, false),
    ('HOST_BILLING', 8, 'due_amt2', 32, 5, 'packed', 2, false),
    ('HOST_BILLING', 9, 'points', 37, 4, 'unsigned', 0, false),
    ('HOST_BILLING', 10, 'late_fee', 41, 3, 'packed', 2, false),
    ('HOST_BILLING', 11, 'filler10', 44, 4, 'text', 0, false)
),
host_files AS (
    SELECT * FROM (
        SELECT upper(trim(feed, ' ')) AS feed, file_id, string_agg(hex(payload), '' ORDER BY block_no) AS content
        FROM mainframe_blocks GROUP BY ALL
    ) JOIN (SELECT feed, max(first_byte + size) AS record_length FROM leaves GROUP BY feed) USING (feed)
),
host_records AS (
    SELECT feed, file_id, record_length, unnest(cut) AS record, generate_subscripts(cut, 1) AS record_no
    FROM (
        SELECT * EXCLUDE (content), regexp_extract_all(content, '.{' || 2 * record_length || '}') AS cut
        FROM host_files
    )
),
host_values AS (
    SELECT feed, file_id, record_no, (record_no - 1) * record_length AS record_offset, place, name, redefines,
        first_byte, nibbles,
        CASE WHEN kind = 'text' THEN rtrim(array_to_string(
                [chr(points[('0x' || pair)::INT + 1]) FOR pair IN regexp_extract_all(nibbles, '..')], ''), ' ')
            WHEN scale = 0 THEN whole::VARCHAR
            ELSE if(whole < 0, '-', '') || abs(whole) // unit || '.' || lpad((abs(whole) % unit)::VARCHAR, scale, '0')
        END AS value
    FROM (
        SELECT *, (SELECT points FROM code_page) AS points, (10 ** scale)::BIGINT AS unit,
            substr(record, 2 * first_byte + 1, 2 * size) AS nibbles,
            if(kind = 'zoned', regexp_replace(nibbles, '.(.)', '\1', 'g') || nibbles[-2], nibbles) AS packed,
            CASE WHEN kind IN ('signed', 'unsigned') THEN ('0x' || nibbles)::UBIGINT::HUGEINT
                    - if(kind = 'signed' AND nibbles >= '8', 1::HUGEINT << (8 * size), 0)
                WHEN kind <> 'text' AND regexp_full_match(packed, '[0-9]+[CDF]')
                    THEN packed[:-2]::HUGEINT * if(packed[-1] = 'D', -1, 1) END AS whole
        FROM host_records JOIN leaves USING (feed)
    )
)
