SELECT model_name, case_id, merchant_id, count(*) OVER whole AS merchant_cases, risk_score,
    quantile_cont(risk_score, 0.9) OVER whole AS cutoff,
    row_number() OVER (whole ORDER BY risk_score DESC, case_id) AS queue_position
FROM holdout_scores
WHERE merchant_id IS NOT NULL
WINDOW whole AS (PARTITION BY model_name, merchant_id)
QUALIFY 10 * (count(*) OVER (whole ORDER BY risk_score) - 1) >= 9 * (merchant_cases - 1)
