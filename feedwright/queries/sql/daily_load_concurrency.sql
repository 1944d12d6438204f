SELECT started_at::DATE AS day, count(*) AS runs_started, max(level) AS peak_level,
    count(*) FILTER (level > 10) AS runs_over_limit
FROM (
    SELECT *, (SELECT count(*) FROM runs b WHERE b.started_at <= a.started_at AND a.started_at < b.ended_at) AS level
    FROM runs a
) GROUP BY ALL
