WITH classes AS (
    SELECT if(class_label = 1, 'disputed', 'undisputed') AS report_line,
        coalesce(avg(correct) FILTER (predicted = class_label), 0) AS precision_value,
        coalesce(avg(correct) FILTER (actual_disputed = class_label), 0) AS recall_value,
        coalesce(2 * precision_value * recall_value / nullif(precision_value + recall_value, 0), 0)
            AS f1_value,
        count(*) FILTER (actual_disputed = class_label) AS support, avg(correct) AS accuracy
    FROM (
        SELECT actual_disputed, (risk_score > 0.5)::INT AS predicted,
            (actual_disputed = predicted)::INT AS correct, unnest([0, 1]) AS class_label
        FROM decision_trail)
    GROUP BY class_label)
FROM classes
UNION ALL
SELECT 'macro', avg(precision_value), avg(recall_value), avg(f1_value), sum(support)::BIGINT,
    max(accuracy)
FROM classes
UNION ALL
SELECT 'weighted', weighted_avg(precision_value, support), weighted_avg(recall_value, support),
    weighted_avg(f1_value, support), sum(support)::BIGINT, max(accuracy)
FROM classes
