WITH cases AS (SELECT 'all' AS series, * FROM decision_trail)
SELECT y.cases AS total, y.* EXCLUDE (series, cases) FROM $review_yield y
