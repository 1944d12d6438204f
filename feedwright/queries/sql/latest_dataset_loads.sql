SELECT c.dataset, c.* EXCLUDE (dataset, entity_table, entity_field), l.* EXCLUDE (sourceid)
FROM dataset_catalog c JOIN dataset_loads l ON l.sourceid = c.sourceid
QUALIFY l.ingestion_ts = max(l.ingestion_ts) OVER (PARTITION BY c.sourceid)
