-- Each order row with its merchant's earlier and earlier disputed orders.
SELECT order_id, merchant_id, order_purchase_timestamp,
    CASE WHEN merchant_id IS NOT NULL THEN count(*) OVER earlier END
        AS merchant_previous_order_count,
    CASE WHEN merchant_id IS NOT NULL THEN count(*) FILTER (is_disputed = 1) OVER earlier END
        AS merchant_previous_dispute_count,
    merchant_previous_dispute_count / nullif(merchant_previous_order_count, 0)
        AS merchant_previous_dispute_rate
FROM $flagged_orders
WINDOW earlier AS (
    PARTITION BY merchant_id ORDER BY order_purchase_timestamp NULLS LAST, order_id NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
