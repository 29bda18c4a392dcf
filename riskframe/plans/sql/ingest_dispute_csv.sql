SELECT file_name, record_no, outcome,
    v['dispute_id']::BIGINT AS dispute_id,
    v['transaction_id']::BIGINT AS transaction_id,
    v['canonical_order_id']::BIGINT AS canonical_order_id,
    v['dispute_type'] AS dispute_type,
    v['dispute_reason'] AS dispute_reason,
    v['dispute_amount']::DOUBLE AS dispute_amount,
    v['dispute_status'] AS dispute_status,
    v['dispute_opened_at']::TIMESTAMP AS dispute_opened_at,
    v['claim_text'] AS claim_text
FROM $checked_records
WHERE source = 'disputes'
