WITH cases AS MATERIALIZED (
    SELECT model_id AS series, row_no, risk_score,
        if(risk_score >= review_cutoff, 'escalate', 'resolve') AS decision,
        EXISTS (FROM payment_disputes d WHERE d.transaction_id = t.transaction_id)::INT
            AS actual_disputed,
        arg_max(decision, model_id) OVER (PARTITION BY row_no) AS decided
    FROM $terms_of_all_models t WHERE feature = 'payment_value'),
swaps AS (
    SELECT series, count(*) FILTER (decision < decided) AS swapped_in,
        count(*) FILTER (decision > decided) AS swapped_out,
        count(*) FILTER (decision < decided AND actual_disputed = 1) AS disputes_gained,
        count(*) FILTER (decision > decided AND actual_disputed = 1) AS disputes_lost
    FROM cases GROUP BY series)
SELECT series AS model_id, series = max(series) OVER () AS in_use, y.cases AS total, disputed,
    reviewed, caught, review_precision, review_recall, review_lift, roc_auc,
    swaps.* EXCLUDE (series)
FROM $review_yield y JOIN swaps USING (series)
