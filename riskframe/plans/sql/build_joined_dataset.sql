SELECT t.*, o.*, d.dispute_id, d.dispute_type, d.dispute_reason, d.dispute_amount, d.dispute_status,
    (d.transaction_id IS NOT NULL)::INT AS is_disputed
FROM $clean_transactions t
LEFT JOIN $clean_orders o ON o.order_id = t.canonical_order_id
LEFT JOIN $clean_disputes d ON d.transaction_id = t.transaction_id
