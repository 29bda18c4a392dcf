WITH records AS $record_fields,
header_fields AS (
    SELECT file_name, len(fields) AS width, unnest(range(len(fields)))::INT AS position,
        unnest(fields) AS column_name
    FROM records WHERE record_no = 0),
cells AS (
    SELECT h.*, r.fields[position + 1] AS cell, r.fields[position + 1] IN $missing_tokens AS missing
    FROM header_fields h
    LEFT JOIN records r ON r.file_name = h.file_name AND r.record_no > 0 AND len(r.fields) = width)
SELECT file_name, position, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(
            missing OR regexp_full_match(cell, '-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?'))
            THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (NOT missing) AS filled_values, count(*) FILTER (missing) AS missing_values
FROM cells
GROUP BY file_name, position, column_name
