SELECT tableid, count(column_id)::INT AS column_count,
    coalesce(list(name ORDER BY place) FILTER (place > 0), []) AS column_names,
    coalesce(list(if(type_name = '', 'STRING', type_name) ORDER BY place) FILTER (place > 0), []) AS column_types,
    coalesce(list(coalesce(trim(column_position, ' '), '') ORDER BY place) FILTER (place > 0), []) AS column_positions,
    coalesce(list(pattern ORDER BY place) FILTER (place > 0), []) AS date_formats, declared_width,
    CASE WHEN file_columns > 0 THEN coalesce(trim(last_position, ' '), '') END AS last_position
FROM widths LEFT JOIN cols USING (tableid) GROUP BY ALL
