-- Each data record's outcome and, if it is 'ok', its readable values by column name.
WITH cells AS (
    SELECT r.*, rejected, len(header) AS width, column_name, column_type,
        fields[list_position(header, column_name)] AS cell
    FROM $record_fields r
    JOIN $export_files USING (file_name, source)
    JOIN $declared_columns USING (source)
    WHERE record_no > 0),
checked AS (
    SELECT *, CASE
        WHEN cell IS NULL OR cell IN $missing_tokens THEN NULL
        WHEN column_type = 'BIGINT' THEN regexp_full_match(cell, '-?[0-9]{1,18}')
        WHEN column_type = 'DOUBLE'
            THEN regexp_full_match(cell, '-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?')
        WHEN column_type = 'TIMESTAMP'
            THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND cell >= '0001' AND try_cast(cell AS TIMESTAMP) IS NOT NULL
        ELSE true END AS readable
    FROM cells)
SELECT file_name, record_no, source,
    CASE WHEN rejected THEN 'rejected_file'
        WHEN max(len(fields)) IS DISTINCT FROM width THEN 'malformed'
        WHEN bool_or(NOT readable AND column_type <> 'TIMESTAMP') THEN 'bad_number'
        ELSE 'ok' END AS outcome,
    coalesce(bool_or(NOT readable), false) AS has_unreadable,
    CASE WHEN outcome = 'ok'
        THEN map_from_entries(list((column_name, CASE WHEN readable THEN cell END))) END AS v
FROM checked
GROUP BY file_name, record_no, source, rejected, width
