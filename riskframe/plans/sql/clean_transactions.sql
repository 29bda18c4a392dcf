-- The transactions with NaN as null.
SELECT * REPLACE (if(isnan(payment_value), NULL, payment_value) AS payment_value)
FROM payment_transactions
