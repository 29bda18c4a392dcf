SELECT (SELECT count(*) FROM payment_transactions) AS transaction_rows,
    (SELECT count(*) FROM merchant_orders) AS order_rows,
    (SELECT count(*) FROM payment_disputes) AS dispute_rows,
    count(*) AS joined_rows,
    count(*) FILTER (is_disputed = 1) AS disputed_rows,
    count(*) FILTER (order_id IS NULL) AS rows_without_order,
    count(*) - (SELECT count(*) FROM payment_transactions) AS added_rows
FROM $build_joined_dataset
