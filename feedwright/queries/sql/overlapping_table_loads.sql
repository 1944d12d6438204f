WITH touches AS (
    SELECT DISTINCT final_db, table_name, refid, started_at, ended_at
    FROM runs JOIN targets ON unique_id = refid JOIN regs USING (tableid) WHERE final_db <> ''
)
SELECT final_db, table_name, a.refid, a.started_at, count(*) AS other_runs, max(b.ended_at) AS free_at
FROM touches a JOIN touches b USING (final_db, table_name)
WHERE a.refid <> b.refid AND b.started_at <= a.started_at AND a.started_at < b.ended_at GROUP BY ALL
