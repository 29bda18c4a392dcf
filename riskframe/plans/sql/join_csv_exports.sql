SELECT t.* EXCLUDE (outcome), o.* EXCLUDE (file_name, record_no, outcome),
    d.dispute_id, d.dispute_type, d.dispute_reason, d.dispute_amount, d.dispute_status,
    (d.transaction_id IS NOT NULL)::INT AS is_disputed
FROM $ingest_transaction_csv t
LEFT JOIN $ingest_order_csv o ON o.order_id = t.canonical_order_id
LEFT JOIN $ingest_dispute_csv d ON d.transaction_id = t.transaction_id
WHERE t.outcome = 'ok'
