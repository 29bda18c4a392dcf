-- The unquoted fields of every record, or null if its quoting is broken.
SELECT file_name, record_no,
    regexp_extract(file_name, '/(orders|transactions|disputes)\.csv\z', 1) AS source,
    CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
        THEN list_transform(
            regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
        END AS fields
FROM export_records
