SELECT 'transaction_without_order' AS problem, transaction_id, canonical_order_id,
    NULL::BIGINT AS dispute_id
FROM payment_transactions t
WHERE NOT EXISTS (FROM merchant_orders o WHERE o.order_id = t.canonical_order_id)
UNION ALL
SELECT 'dispute_without_order', transaction_id, canonical_order_id, dispute_id
FROM payment_disputes d
WHERE NOT EXISTS (FROM merchant_orders o WHERE o.order_id = d.canonical_order_id)
UNION ALL
SELECT 'dispute_without_transaction', transaction_id, canonical_order_id, dispute_id
FROM payment_disputes d
WHERE NOT EXISTS (FROM payment_transactions t WHERE t.transaction_id = d.transaction_id)
UNION ALL
SELECT 'dispute_order_mismatch', transaction_id, canonical_order_id, dispute_id
FROM payment_disputes d
WHERE d.canonical_order_id IS NOT NULL
    AND EXISTS (FROM payment_transactions t WHERE t.transaction_id = d.transaction_id)
    AND NOT EXISTS (
        FROM payment_transactions t
        WHERE t.transaction_id = d.transaction_id AND t.canonical_order_id = d.canonical_order_id)
