WITH entries AS (
    SELECT k.sourceid, d.tableid, d.folder, (
        SELECT min(column_id) FROM cols c WHERE c.tableid = d.tableid
            AND d.table_name = upper(trim(k.entity_table, ' ')) AND c.name = upper(trim(k.entity_field, ' '))
    ) AS column_id
    FROM dataset_catalog k JOIN deliveries d ON d.dataset = upper(trim(k.dataset, ' '))
)
SELECT sourceid, tableid, folder, delivery_ts, ingestion_row_cnt,
    CASE WHEN column_id IS NOT NULL THEN coalesce(entities, 0) END AS entity_cnt
FROM entries
JOIN (
    SELECT tableid, folder, max(modified_at) AS delivery_ts, sum(record_count)::BIGINT AS ingestion_row_cnt
    FROM delivered_files GROUP BY ALL
) USING (tableid, folder)
LEFT JOIN (SELECT tableid, folder, column_id, count(DISTINCT value) AS entities FROM cells GROUP BY ALL)
    USING (tableid, folder, column_id)
