SELECT model_name, actual, predicted,
    count(*) FILTER (actual_disputed = actual AND (risk_score > 0.5)::INT = predicted) AS cases
FROM (
    SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM holdout_scores)
GROUP BY model_name, actual, predicted
