SELECT order_id, merchant_previous_order_count, merchant_previous_dispute_count,
    merchant_previous_dispute_rate,
    coalesce(order_purchase_timestamp < '2025-10-01', false) AS first_load,
    CASE WHEN first_load AND merchant_id IS NOT NULL
        THEN count(*) FILTER (disputed_early) OVER (
            PARTITION BY merchant_id ORDER BY merchant_previous_order_count
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS first_dispute_count
FROM (
    SELECT *, order_id IN (
        SELECT canonical_order_id FROM payment_disputes WHERE dispute_opened_at < '2025-10-01')
        AS disputed_early
    FROM $merchant_timeline)
