SELECT transaction_id, t.canonical_order_id, payment_type, payment_value, dispute_id,
    dispute_amount, dispute_opened_at
FROM $clean_transactions t JOIN $clean_disputes USING (transaction_id)
