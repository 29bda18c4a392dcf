SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    count(*) AS order_count, count(*) FILTER (excess > 0) AS leaking_count,
    leaking_count / order_count AS leaking_share, sum(excess)::BIGINT AS total_excess,
    max(excess) AS max_excess
FROM (
    SELECT order_purchase_timestamp, merchant_previous_dispute_count - known_dispute_count AS excess
    FROM $merchant_timeline
    JOIN $known_merchant_counts USING (merchant_id, order_purchase_timestamp))
GROUP BY purchase_month
