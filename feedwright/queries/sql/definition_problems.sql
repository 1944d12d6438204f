WITH fixed AS (SELECT * FROM cols JOIN tabs USING (tableid)
    WHERE upper(table_delimiter) IN ('NO DELIMITER', 'NO DEMILITER')),
problems AS (
    SELECT tableid, 'not registered' AS problem FROM tabs WHERE tableid NOT IN (SELECT tableid FROM regs)
    UNION SELECT tableid, 'no columns' FROM tabs WHERE tableid NOT IN (SELECT tableid FROM cols)
    UNION SELECT tableid, 'column id gap' FROM cols WHERE column_id <> place
    UNION SELECT tableid, 'duplicate column name' FROM cols GROUP BY tableid, name HAVING count(*) > 1
    UNION SELECT tableid, 'blank type' FROM cols WHERE type_name = ''
    UNION SELECT tableid, 'timestamp without format' FROM cols WHERE type_name = 'TIMESTAMP' AND pattern = ''
    UNION SELECT tableid, 'bad position' FROM fixed WHERE NOT is_range
    UNION SELECT tableid, 'overlapping positions' FROM fixed a JOIN fixed b USING (tableid)
        WHERE a.place < b.place AND a.is_range AND b.is_range AND a.first_char <= b.last_char
            AND b.first_char <= a.last_char
)
SELECT tableid, problem,
    (SELECT count(*) FROM requests r WHERE r.dataset = t.dataset AND r.raw_table = t.raw_table) AS requests
FROM problems JOIN tabs t USING (tableid) WHERE coalesce(trim(copybook, ' '), '') = ''
