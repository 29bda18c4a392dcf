WITH candidates AS (
    SELECT model_name, threshold AS cutoff, true_positives AS caught,
        false_positives AS false_alarms
    FROM $threshold_curve
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0 FROM holdout_scores),
outcomes AS (
    SELECT *, max(caught) OVER (PARTITION BY model_name) - caught AS missed FROM candidates)
SELECT model_name, miss_cost, cutoff, caught + false_alarms AS reviewed, false_alarms, missed,
    false_alarms + miss_cost * missed AS total_cost
FROM (SELECT *, unnest([5, 10, 20]) AS miss_cost FROM outcomes)
QUALIFY row_number() OVER (PARTITION BY model_name, miss_cost ORDER BY total_cost, reviewed) = 1
