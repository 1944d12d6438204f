WITH fresh AS (SELECT refid, check_name, status = 'Failure' AS failed FROM comparisons)
SELECT refid, count(*) AS checks, coalesce(list(check_name ORDER BY check_name) FILTER (failed), []) AS failed_checks,
    if(bool_or(failed), 'FAIL', 'PASS') AS verdict
FROM (
    SELECT * FROM fresh UNION ALL
    SELECT * FROM stored_checks ANTI JOIN fresh USING (refid, check_name) WHERE refid IN (SELECT refid FROM fresh)
) GROUP BY refid
