-- The disputes with NaN as null.
SELECT * REPLACE (if(isnan(dispute_amount), NULL, dispute_amount) AS dispute_amount)
FROM payment_disputes
