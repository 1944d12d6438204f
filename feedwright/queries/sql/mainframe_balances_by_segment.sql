WITH accounts AS (
    SELECT (max(value) FILTER (name = 'acct_no'))::BIGINT AS acct_no, max(value) FILTER (name = 'product_cd')
        AS product_cd,
        (max(value) FILTER (name = 'ledger_bal'))::DECIMAL(13, 2) AS balance
    FROM host_values WHERE feed = 'HOST_ACCOUNT' GROUP BY file_id, record_no
),
owners AS (
    SELECT try_cast(regexp_extract(account_no, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS acct_no, min(customer_no) AS owner
    FROM account_link WHERE holder_role = 'OWNER' GROUP BY ALL
),
segments AS (
    SELECT owner, min(nullif(segment, '')) AS segment FROM (
        SELECT max(as_bigint) FILTER (name = 'CUSTOMER_NO') AS owner, max(upper(text)) FILTER (name = 'SEGMENT')
            AS segment
        FROM loaded_cells WHERE table_name = 'CUSTOMER_MASTER' AND data_source = 'CRM' GROUP BY tableid,
            file_id, line_no
    ) GROUP BY owner
)
SELECT segment, product_cd, count(*) AS records, count(DISTINCT owner) AS owners,
    coalesce(sum(balance), 0)::DECIMAL(23, 2) AS total_balance
FROM accounts LEFT JOIN owners USING (acct_no) LEFT JOIN segments USING (owner) GROUP BY ALL
