WITH timeline AS $upsert_order_updates,
touched_customers AS (
    SELECT customer_id FROM $winning_updates
    UNION
    SELECT o.customer_id FROM merchant_orders o JOIN order_updates u ON u.order_id = o.order_id)
SELECT *, coalesce(customer_id IN (FROM touched_customers), false) AS touched
FROM $customer_features
