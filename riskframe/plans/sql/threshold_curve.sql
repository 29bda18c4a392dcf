SELECT DISTINCT model_name, dense_rank() OVER falling AS position, risk_score AS threshold,
    count(*) FILTER (actual_disputed = 1) OVER falling AS true_positives,
    count(*) FILTER (actual_disputed = 0) OVER falling AS false_positives,
    true_positives / (true_positives + false_positives) AS precision_value,
    true_positives / nullif(sum(actual_disputed) OVER whole, 0) AS recall_value,
    false_positives / nullif(sum(1 - actual_disputed) OVER whole, 0) AS false_positive_rate
FROM holdout_scores
WINDOW whole AS (PARTITION BY model_name),
    falling AS (PARTITION BY model_name ORDER BY risk_score DESC)
