-- What the stored decisions catch, per `series` of an enclosing query's `cases`.
SELECT r.series, r.cases, r.positives AS disputed, reviewed, caught,
    disputed / r.cases AS dispute_rate,
    coalesce(caught / nullif(reviewed, 0), 0) AS review_precision,
    coalesce(caught / nullif(disputed, 0), 0) AS review_recall,
    review_precision / nullif(dispute_rate, 0) AS review_lift, roc_auc, average_precision
FROM $ranked_cases r
JOIN (
    SELECT series, count(*) FILTER (decision = 'escalate') AS reviewed,
        count(*) FILTER (decision = 'escalate' AND actual_disputed = 1) AS caught
    FROM cases GROUP BY series) USING (series)
