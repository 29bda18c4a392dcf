SELECT source, outcome, count(*) AS record_count, count(DISTINCT file_name) AS file_count
FROM $checked_records
GROUP BY source, outcome
