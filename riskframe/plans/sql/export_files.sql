-- Each export file with its header's names and whether they lack a link column.
SELECT file_name, source, coalesce(max(fields) FILTER (record_no = 0), []) AS header,
    NOT list_has_all(
        header, if(source = 'orders', ['order_id'], ['transaction_id', 'canonical_order_id']))
        AS rejected
FROM $record_fields
WHERE source <> ''
GROUP BY file_name, source
