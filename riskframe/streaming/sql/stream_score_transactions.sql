SELECT transaction_id, order_id, model_id, risk_score, review_cutoff, decision
FROM $score_transactions JOIN risk_models USING (model_id)
