SELECT transaction_id, j.order_id, dispute_id, is_disputed, payment_value, payment_total,
    payment_installments, payment_count, delivery_delay_days, purchase_to_delivery_days,
    payment_type, authorization_status, transaction_status, order_status, order_channel,
    derived_delivery_state, c.* EXCLUDE (order_id), m.* EXCLUDE (order_id)
FROM $build_joined_dataset j
LEFT JOIN $build_customer_history c ON c.order_id = j.order_id
LEFT JOIN $build_merchant_history m ON m.order_id = j.order_id
