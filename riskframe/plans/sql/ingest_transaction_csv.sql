SELECT file_name, record_no, outcome,
    v['transaction_id']::BIGINT AS transaction_id,
    v['canonical_order_id']::BIGINT AS canonical_order_id,
    v['payment_type'] AS payment_type,
    v['payment_installments']::BIGINT AS payment_installments,
    v['payment_value']::DOUBLE AS payment_value,
    v['authorization_status'] AS authorization_status,
    v['transaction_status'] AS transaction_status
FROM $checked_records
WHERE source = 'transactions'
