WITH last_two AS (
    SELECT tableid, unique_id FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY tableid ORDER BY unique_id DESC) <= 2
        AND count(*) OVER (PARTITION BY tableid) >= 2
),
keyed AS (
    SELECT tableid, is_current, column_id, name, if(name = 'CUSTOMER_NO', as_bigint::VARCHAR, value) AS value,
        max(as_bigint) FILTER (name = 'CUSTOMER_NO') OVER (PARTITION BY tableid, file_id, line_no) AS customer_no
    FROM cells JOIN last_two USING (tableid, unique_id) WHERE table_name = 'CUSTOMER_MASTER'
),
value_sets AS (
    SELECT tableid, customer_no, column_id, name, list_sort(list(DISTINCT [value]) FILTER (is_current)) AS now,
        list_sort(list(DISTINCT [value]) FILTER (NOT is_current)) AS before
    FROM keyed WHERE customer_no IS NOT NULL GROUP BY ALL
)
SELECT tableid, customer_no, CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END
    AS change, coalesce(list(name ORDER BY column_id) FILTER (now IS NOT NULL AND before IS NOT NULL), [])
        AS changed_columns
FROM value_sets WHERE now IS DISTINCT FROM before GROUP BY ALL
