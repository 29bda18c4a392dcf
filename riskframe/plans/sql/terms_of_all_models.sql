-- Per payment, saved model and term, the feature's value and the payment's score.
SELECT *,
    1 / (1 + exp(-intercept - sum(contribution ORDER BY feature) OVER payment)) AS risk_score
FROM (
    SELECT *, coalesce(given, fill_value) AS feature_value,
        coefficient * feature_value AS contribution
    FROM $model_inputs JOIN model_terms USING (model_id, feature))
WINDOW payment AS (PARTITION BY row_no, model_id)
