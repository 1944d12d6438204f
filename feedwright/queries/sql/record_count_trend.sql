SELECT * EXCLUDE (x), regr_intercept(record_count, x) OVER series + x * regr_slope(record_count, x) OVER series
    AS expected_count, abs(record_count - expected_count) > greatest(abs(expected_count) / 4, 1) AS unusual
FROM (SELECT *, epoch_us(measured_at) - min(epoch_us(measured_at)) OVER (PARTITION BY object_name) AS x
    FROM sender_counts)
WINDOW series AS (PARTITION BY object_name) QUALIFY count(DISTINCT x) OVER series >= 3
