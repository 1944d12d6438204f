SELECT dataset, date_trunc('hour', rec_insert_date) AS hour_start, count(*) FILTER (status = 'DI Started') AS started,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (status IN ('Failed', 'Failed - invalid priorityflag')) AS failed
FROM (
    SELECT DISTINCT refid, status, rec_insert_date, upper(trim(dataset_id, ' ')) AS dataset
    FROM request_status WHERE refid IS NOT NULL
) GROUP BY ALL
