SELECT dispute_id, transaction_id, canonical_order_id, dispute_opened_at, order_purchase_timestamp,
    order_delivered_customer_date,
    (epoch_us(order_delivered_customer_date) - epoch_us(dispute_opened_at)) / 86400e6
        AS days_delivery_minus_dispute,
    (epoch_us(dispute_opened_at) - epoch_us(order_purchase_timestamp)) / 86400e6
        AS days_dispute_minus_purchase,
    CASE sign(days_delivery_minus_dispute)
        WHEN 1 THEN 'before_delivery' WHEN 0 THEN 'at_delivery' WHEN -1 THEN 'after_delivery'
        ELSE 'unknown' END AS timing
FROM payment_disputes LEFT JOIN merchant_orders ON order_id = canonical_order_id
