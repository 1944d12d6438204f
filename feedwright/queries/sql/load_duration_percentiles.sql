SELECT dataset, raw_table, len(seconds) AS runs, seconds[(50 * len(seconds) + 99) // 100] AS p50_seconds,
    seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds, seconds[-1] AS max_seconds
FROM (
    SELECT dataset, raw_table, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6)) AS seconds
    FROM runs JOIN requests ON unique_id = refid WHERE status = 'Completed' GROUP BY ALL
)
