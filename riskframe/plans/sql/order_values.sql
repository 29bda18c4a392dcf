SELECT order_id, customer_id, coalesce(paid, 0) AS order_value,
    coalesce(order_status = 'canceled', false)::INT AS is_canceled,
    coalesce(delivery_delay_days > 0, false)::INT AS is_delayed
FROM $clean_orders LEFT JOIN $order_totals USING (order_id)
