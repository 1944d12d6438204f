SELECT *, CASE WHEN decision = 'eligible' THEN row_number() OVER (PARTITION BY clock, decision ORDER BY unique_id) END
    AS queue_position
FROM (
    SELECT unique_id, clock, CASE WHEN priority IN ('PEAK', 'IMMEDIATE') THEN 'eligible'
        WHEN priority = 'OFF-PEAK' THEN if(clock > '17:00:00' OR clock < '05:00:00', 'eligible', 'deferred')
        ELSE 'invalid' END AS decision
    FROM (
        SELECT unique_id, upper(processing_priority) AS priority, unnest(['05:00:00', '17:00:00', '23:30:00']) AS clock
        FROM request_states WHERE is_open AND acknowledged
    )
)
