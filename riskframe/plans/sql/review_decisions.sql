-- A score reaches the cutoff exactly if its last rank is at or past position 0.9(n - 1).
SELECT model_name, case_id, risk_score, quantile_cont(risk_score, 0.9) OVER whole AS cutoff,
    if(10 * (count(*) OVER rising - 1) >= 9 * (count(*) OVER whole - 1), 'escalate', 'resolve')
        AS decision
FROM holdout_scores
WINDOW whole AS (PARTITION BY model_name), rising AS (PARTITION BY model_name ORDER BY risk_score)
