WITH versions AS (
    SELECT 'payment_transactions.transaction_id' AS key_name, transaction_id AS key_value, copies
    FROM (SELECT *, count(*) AS copies FROM $clean_transactions GROUP BY ALL)
    UNION ALL
    SELECT 'merchant_orders.order_id', order_id, copies
    FROM (SELECT *, count(*) AS copies FROM $clean_orders GROUP BY ALL)
    UNION ALL
    SELECT 'payment_disputes.dispute_id', dispute_id, copies
    FROM (SELECT *, count(*) AS copies FROM $clean_disputes GROUP BY ALL)
    UNION ALL
    SELECT 'payment_disputes.transaction_id', transaction_id, copies
    FROM (SELECT *, count(*) AS copies FROM $clean_disputes GROUP BY ALL)
    WHERE transaction_id IS NOT NULL)
SELECT key_name, key_value, sum(copies)::BIGINT AS row_count, row_count - 1 AS surplus_rows,
    count(*) AS versions
FROM versions
GROUP BY key_name, key_value
HAVING row_count > 1
