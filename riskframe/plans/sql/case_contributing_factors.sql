SELECT transaction_id, order_id, risk_score,
    (row_number() OVER (PARTITION BY row_no ORDER BY contribution DESC, feature))::INT AS position,
    feature, feature_value, contribution
FROM $scored_terms
WHERE risk_score >= review_cutoff AND contribution > 0
QUALIFY position <= 3
