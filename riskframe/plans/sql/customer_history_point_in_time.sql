WITH valued AS (
    SELECT order_id, customer_id, order_purchase_timestamp AS purchased, paid,
        order_delivered_customer_date AS delivered, delivery_delay_days AS delay
    FROM $clean_orders LEFT JOIN $order_totals USING (order_id)),
moments AS (
    SELECT DISTINCT customer_id, purchased FROM valued
    WHERE customer_id IS NOT NULL AND purchased IS NOT NULL),
known AS (
    SELECT m.customer_id, m.purchased, count(e.purchased) AS known_order_count,
        coalesce(sum(e.paid), 0) AS known_total_spend,
        (epoch_us(m.purchased) - epoch_us(max(e.purchased))) / 86400e6 AS days_since_known_order,
        count(e.delay) FILTER (e.delivered < m.purchased) AS known_delivery_count,
        avg(e.delay) FILTER (e.delivered < m.purchased) AS known_avg_delay,
        avg((e.delay > 0)::INT) FILTER (e.delivered < m.purchased) AS known_delayed_rate
    FROM moments m LEFT JOIN valued e ON e.customer_id = m.customer_id AND e.purchased < m.purchased
    GROUP BY m.customer_id, m.purchased)
SELECT order_id, customer_id, known_order_count, known_total_spend, days_since_known_order,
    known_delivery_count, known_avg_delay, known_delayed_rate
FROM valued LEFT JOIN known USING (customer_id, purchased)
