-- The sum of the payments of each order that has any.
SELECT canonical_order_id AS order_id, sum(payment_value) AS paid
FROM $clean_transactions
GROUP BY canonical_order_id
