SELECT transaction_id, order_id, model_id, risk_score, (risk_score > 0.5)::INT AS predicted,
    if(risk_score >= review_cutoff, 'escalate', 'resolve') AS decision
FROM $scored_terms
WHERE feature = 'payment_value'
