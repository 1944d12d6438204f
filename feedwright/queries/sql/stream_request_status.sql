SELECT refid, arg_max(status, place) AS status, max(rec_insert_date) AS status_at,
    min(rec_insert_date) AS first_seen_at, arg_max(is_end, place) AS finished
FROM statuses GROUP BY refid
