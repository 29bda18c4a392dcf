SELECT customer_id, count(*) AS order_count, coalesce(sum(paid), 0) AS total_spend,
    count(*) FILTER (order_status = 'canceled') AS cancel_count,
    count(*) FILTER (delivery_delay_days > 0) AS delayed_count,
    coalesce(sum(delivery_delay_days), 0) / count(*) AS avg_delivery_delay,
    max(order_purchase_timestamp) AS last_purchase
FROM $clean_orders LEFT JOIN $order_totals USING (order_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
