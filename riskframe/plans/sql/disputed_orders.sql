SELECT order_id, customer_id, merchant_id, order_status, order_channel, order_purchase_timestamp,
    order_delivered_customer_date
FROM $flagged_orders
WHERE is_disputed = 1
