SELECT transaction_rows, disputed_ids, disputed_ids / nullif(transaction_rows, 0) AS dispute_rate,
    (SELECT count(*) - count(DISTINCT [transaction_id]) FROM payment_transactions)
        AS surplus_transactions,
    (SELECT count(*) - count(DISTINCT [order_id]) FROM merchant_orders) AS surplus_orders,
    (SELECT count(*) - count(DISTINCT [dispute_id]) FROM payment_disputes) AS surplus_disputes,
    (SELECT count(transaction_id)
        FROM (SELECT transaction_id FROM payment_disputes GROUP BY 1 HAVING count(*) > 1))
        AS multi_disputed,
    first_purchase, last_purchase, first_disputed_purchase, last_disputed_purchase,
    (SELECT avg(is_disputed) FROM $label_transactions) AS overall_rate,
    (SELECT stddev_samp(m.dispute_rate) FROM $merchant_dispute_rates m) AS merchant_rate_std
FROM (
    SELECT (SELECT count(*) FROM payment_transactions) AS transaction_rows,
        (SELECT count(DISTINCT transaction_id) FROM payment_disputes) AS disputed_ids,
        min(order_purchase_timestamp) AS first_purchase,
        max(order_purchase_timestamp) AS last_purchase,
        min(order_purchase_timestamp) FILTER (is_disputed = 1) AS first_disputed_purchase,
        max(order_purchase_timestamp) FILTER (is_disputed = 1) AS last_disputed_purchase
    FROM $flagged_orders)
