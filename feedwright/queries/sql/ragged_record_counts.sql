SELECT tableid, folder, len(pieces)::INT AS piece_count, count(*) AS records, count(DISTINCT file_id) AS files,
    (len(pieces) - file_columns)::INT AS surplus
FROM records JOIN widths USING (tableid) WHERE file_kind = 'delimited' GROUP BY ALL
