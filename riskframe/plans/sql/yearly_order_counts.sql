SELECT year(order_purchase_timestamp)::INT AS purchase_year, count(*) AS order_count,
    sum(is_disputed)::BIGINT AS disputed_count
FROM $flagged_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY purchase_year
ORDER BY purchase_year
