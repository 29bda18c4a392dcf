SELECT *, disputed / nullif(population, 0) AS dispute_rate
FROM (
    SELECT 'joined_rows' AS definition, count(*) AS population,
        count(*) FILTER (is_disputed = 1) AS disputed
    FROM $build_joined_dataset
    UNION ALL
    SELECT 'transaction_flag', count(*),
        count(*) FILTER (transaction_id IN (SELECT transaction_id FROM payment_disputes))
    FROM payment_transactions
    UNION ALL
    SELECT 'order_flag', count(*), count(*) FILTER (is_disputed = 1) FROM $flagged_orders
    UNION ALL
    SELECT 'distinct_ids', count(*), (SELECT count(DISTINCT transaction_id) FROM payment_disputes)
    FROM payment_transactions)
