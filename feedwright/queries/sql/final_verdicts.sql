SELECT refid, count(check_name) AS checks, count(*) FILTER (failed) AS failed_checks,
    if(checks > 0 AND failed_checks = 0, 'PASS', 'FAIL') AS verdict
FROM (SELECT refid FROM check_results UNION SELECT refid FROM statuses WHERE status = 'Completed')
LEFT JOIN stored_checks USING (refid) GROUP BY refid
