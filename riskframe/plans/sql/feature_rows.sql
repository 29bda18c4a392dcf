-- The joined rows with the derived numbers and the amount bucket. No value lies between the two
-- that a tertile interpolates, so comparing with the lower one is exact.
WITH filled AS (
    SELECT *, coalesce(payment_value, median(payment_value) OVER ()) AS amount
    FROM $build_joined_dataset),
edges AS (
    SELECT amounts[(len(amounts) - 1) // 3 + 1] AS low_edge,
        amounts[(len(amounts) - 1) * 2 // 3 + 1] AS high_edge
    FROM (SELECT list(amount ORDER BY amount) AS amounts FROM filled))
SELECT *,
    CASE WHEN amount <= (SELECT low_edge FROM edges) THEN 'low'
        WHEN amount <= (SELECT high_edge FROM edges) THEN 'medium' ELSE 'high' END AS amount_bucket,
    payment_total / nullif(payment_value, 0) AS total_to_value_ratio,
    coalesce(delivery_delay_days > 0, false)::INT AS is_delayed,
    hour(order_purchase_timestamp)::INT AS purchase_hour,
    (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dow
FROM filled
