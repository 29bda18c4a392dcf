SELECT (row_number() OVER (ORDER BY dispute_rate DESC, merchant_id))::INT AS position,
    merchant_id, transaction_count, dispute_rate,
    (SELECT avg(is_disputed) FROM $label_transactions) AS overall_rate
FROM $merchant_dispute_rates
ORDER BY position
LIMIT 10
