SELECT file_name, count(outcome) AS records, rejected,
    count(*) FILTER (outcome = 'ok') AS ok_records,
    count(*) FILTER (outcome = 'malformed') AS malformed_records,
    count(*) FILTER (outcome = 'bad_number') AS bad_number_records,
    count(*) FILTER (outcome = 'ok' AND has_unreadable) AS bad_time_records,
    absent_columns, unknown_columns,
    NOT rejected AND ok_records = records AND bad_time_records = 0 AS passes
FROM (
    SELECT file_name, rejected,
        list_sort(list_filter(declared, lambda n: n NOT IN header)) AS absent_columns,
        list_sort(list_distinct(list_filter(header, lambda n: n NOT IN declared)))
            AS unknown_columns
    FROM $export_files
    JOIN (SELECT source, list(column_name) AS declared FROM $declared_columns GROUP BY source)
        USING (source))
LEFT JOIN $checked_records USING (file_name)
GROUP BY file_name, rejected, absent_columns, unknown_columns
