SELECT folder,
    if(folder IN (SELECT destination_path FROM requests), 'no usable definition', 'never requested') AS reason,
    count(*) AS files, sum(line_count)::BIGINT AS line_count, min(modified_at) AS oldest_file_at
FROM files
WHERE folder NOT IN (SELECT folder FROM deliveries) AND folder NOT LIKE '%/control/' AND folder NOT LIKE '%/extract/'
GROUP BY folder
