WITH cases AS (
    FROM (
        SELECT risk_score, actual_disputed, decision,
            COLUMNS('^(payment_type|[a-z]+_status|order_channel|derived_|amount_bucket)')
        FROM decision_trail)
    UNPIVOT (is_set FOR series IN (COLUMNS(* EXCLUDE (risk_score, actual_disputed, decision))))
    WHERE is_set)
SELECT series AS segment, * EXCLUDE (series, dispute_rate, average_precision) FROM $review_yield
