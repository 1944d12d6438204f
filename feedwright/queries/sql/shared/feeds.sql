-- The loaded rows of the bank's feeds.
loaded_cells AS (
    SELECT c.*, y.data_year, c.dataset AS data_source
    FROM cells c JOIN (SELECT DISTINCT tableid, data_year FROM regs) y USING (tableid) WHERE c.is_current
),
deposit_txn AS (
    SELECT data_year, data_source, max(field) FILTER (name = 'ACCOUNT_NO') AS account_no,
        max(as_timestamp) FILTER (name = 'POSTED_ON') AS posted_on, max(field) FILTER (name = 'TXN_CODE') AS txn_code,
        round(max(as_double) FILTER (name = 'AMOUNT') * 100)::BIGINT AS cents
    FROM loaded_cells WHERE table_name = 'DEPOSIT_TXN' GROUP BY tableid, file_id, line_no, data_year, data_source
),
account_link AS (
    SELECT max(as_bigint) FILTER (name = 'CUSTOMER_NO') AS customer_no,
        max(field) FILTER (name = 'ACCOUNT_NO') AS account_no, max(field) FILTER (name = 'HOLDER_ROLE') AS holder_role
    FROM loaded_cells WHERE table_name = 'ACCOUNT_LINK' GROUP BY tableid, file_id, line_no, data_year
)
