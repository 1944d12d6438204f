WITH candidates AS (
    SELECT DISTINCT tableid, unique_id, separator, file_columns, unnest([separator, '|', ',', chr(9), ' ', ';',
        if(upper(table_delimiter) IN ('', 'PIPE', 'COMMA', 'TAB', 'SPACE', 'SEMICOLON', 'NO DELIMITER', 'NO DEMILITER'),
            ',', coalesce(table_delimiter, ','))]) AS candidate
    FROM deliveries JOIN widths USING (tableid) WHERE file_kind = 'delimited'
),
fits AS (
    SELECT tableid, folder, separator, candidate, count(*) AS total, count(*) FILTER (file_columns = if(
        contains(line, '"'),
        len(regexp_extract_all(line || candidate, '("(?:[^"\\]|\\.)*"|.*?)' || regexp_escape(candidate))),
        len(string_split(line, candidate)))) AS fitting
    FROM candidates JOIN records USING (tableid, unique_id) GROUP BY ALL
)
SELECT tableid, folder, separator, total AS records, max(fitting) FILTER (candidate = separator) AS fitting_records,
    first(candidate ORDER BY fitting DESC, candidate <> separator, candidate) AS best_separator,
    max(fitting) AS best_fitting_records
FROM fits GROUP BY ALL
