SELECT t.transaction_id, t.canonical_order_id, t.payment_type, t.transaction_status,
    o.order_id, o.merchant_id, o.order_channel,
    EXISTS (FROM payment_disputes d WHERE d.transaction_id = t.transaction_id)::INT AS is_disputed
FROM payment_transactions t
LEFT JOIN merchant_orders o ON o.order_id = t.canonical_order_id
