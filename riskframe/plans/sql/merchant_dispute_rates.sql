SELECT merchant_id, count(*) AS transaction_count, sum(is_disputed)::BIGINT AS disputed_count,
    disputed_count / transaction_count AS dispute_rate
FROM $label_transactions
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING count(*) >= 20
