-- Per merchant and purchase time, the earlier orders and those of them that were disputed by then.
WITH opened AS (
    SELECT o.merchant_id, o.order_purchase_timestamp AS purchased,
        (SELECT min(dispute_opened_at) FROM payment_disputes d
            WHERE d.canonical_order_id = o.order_id) AS first_opened
    FROM merchant_orders o),
moments AS (
    SELECT DISTINCT merchant_id, purchased FROM opened
    WHERE merchant_id IS NOT NULL AND purchased IS NOT NULL)
SELECT m.merchant_id, m.purchased AS order_purchase_timestamp,
    count(e.purchased) AS known_order_count,
    count(*) FILTER (e.first_opened < m.purchased) AS known_dispute_count
FROM moments m LEFT JOIN opened e ON e.merchant_id = m.merchant_id AND e.purchased < m.purchased
GROUP BY m.merchant_id, m.purchased
