SELECT order_id, merchant_id, order_purchase_timestamp, known_order_count, known_dispute_count,
    known_dispute_count / nullif(known_order_count, 0) AS known_dispute_rate
FROM merchant_orders LEFT JOIN $known_merchant_counts USING (merchant_id, order_purchase_timestamp)
