-- The customer features of the rows of an enclosing query's `timeline`.
SELECT order_id, customer_id,
    CASE WHEN customer_id IS NOT NULL THEN COLUMNS('^customer_(previous|days)_.*') END AS '\0'
FROM (
    SELECT order_id, customer_id,
        count(*) OVER earlier AS customer_previous_order_count,
        coalesce(sum(paid) OVER earlier, 0) AS customer_previous_total_spend,
        avg(coalesce(paid, 0)) OVER earlier AS customer_previous_avg_order_value,
        count(*) FILTER (order_status = 'canceled') OVER earlier AS customer_previous_cancel_count,
        avg(coalesce(order_status = 'canceled', false)::INT) OVER earlier
            AS customer_previous_cancellation_rate,
        CASE WHEN delivery_delay_days IS NOT NULL
            THEN avg(coalesce(delivery_delay_days, 0)) OVER earlier
            END AS customer_previous_avg_delivery_delay,
        avg(coalesce(delivery_delay_days > 0, false)::INT) OVER earlier
            AS customer_previous_delayed_order_rate,
        (epoch_us(order_purchase_timestamp) - epoch_us(lag(order_purchase_timestamp) OVER earlier))
            / 86400e6 AS customer_days_since_previous_order
    FROM timeline LEFT JOIN $order_totals USING (order_id)
    WINDOW earlier AS (
        PARTITION BY customer_id
        ORDER BY order_purchase_timestamp NULLS LAST, order_id NULLS LAST, order_status NULLS LAST,
            delivery_delay_days NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
