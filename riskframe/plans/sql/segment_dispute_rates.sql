SELECT dimension, segment, count(*) AS transaction_count,
    sum(is_disputed)::BIGINT AS disputed_count, disputed_count / transaction_count AS dispute_rate
FROM (
    SELECT unnest(['payment_type', 'order_channel', 'transaction_status']) AS dimension,
        unnest([payment_type, order_channel, transaction_status]) AS segment, is_disputed
    FROM $label_transactions)
WHERE segment IS NOT NULL
GROUP BY dimension, segment
ORDER BY dimension, dispute_rate DESC, segment
