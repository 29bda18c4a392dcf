SELECT t.transaction_id, (count(d.transaction_id) > 0)::INT AS is_disputed,
    count(d.transaction_id) AS dispute_rows, min(dispute_opened_at) AS first_opened_at,
    dispute_rows > 0 AND count(*) FILTER (dispute_opened_at < '2025-10-01') = 0 AS flipped
FROM (SELECT DISTINCT transaction_id FROM payment_transactions WHERE transaction_id IS NOT NULL) t
LEFT JOIN payment_disputes d ON d.transaction_id = t.transaction_id
GROUP BY t.transaction_id
