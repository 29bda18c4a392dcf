WITH cases AS (SELECT model_name AS series, * FROM holdout_scores)
SELECT series AS model_name, * EXCLUDE (series),
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, series))::INT AS position
FROM $ranked_cases
