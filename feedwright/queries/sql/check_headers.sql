SELECT tableid, file_id, found, found = expected AS header_matches,
    list_sort(list_distinct([n FOR n IN expected IF NOT list_contains(found, n)])) AS missing,
    list_sort(list_distinct([n FOR n IN found IF NOT list_contains(expected, n)])) AS unexpected
FROM (
    SELECT tableid, file_id, [upper(regexp_replace(p, '[" ]', '', 'g')) FOR p IN pieces] AS found,
        coalesce((SELECT list(regexp_replace(name, '[" ]', '', 'g') ORDER BY place) FROM cols c
            WHERE c.tableid = l.tableid AND name <> 'ORACLE_ID'), []) AS expected
    FROM read_lines l WHERE is_delivery AND line_no = 1 AND file_kind = 'delimited'
)
