SELECT merchant_id, transaction_count, disputed_count, transaction_count * p AS expected_count,
    (disputed_count - expected_count) / nullif(sqrt(expected_count * (1 - p)), 0) AS z_score,
    CASE WHEN z_score > 1.96 THEN 'high' WHEN z_score < -1.96 THEN 'low' ELSE 'chance' END
        AS verdict
FROM (
    SELECT *, (SELECT avg(is_disputed) FROM $label_transactions) AS p
    FROM $merchant_dispute_rates)
