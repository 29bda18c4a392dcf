-- The AUC from the rank sum of the positives, with tied values at their middle rank.
SELECT feature, count(*) FILTER (hit = 1) AS positives,
    count(*) FILTER (hit = 0) AS negatives,
    (sum(middle_rank * hit) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT feature, if(v IS NULL, NULL, is_disputed) AS hit,
        rank() OVER (PARTITION BY feature ORDER BY v NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS middle_rank
    FROM (
        SELECT is_disputed,
            COLUMNS('^payment_(value|total|installments|count)|_days|^customer_|^merchant_')::DOUBLE
        FROM $attach_history_features)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (is_disputed)))))
GROUP BY feature
