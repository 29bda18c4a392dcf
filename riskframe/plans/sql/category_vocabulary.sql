WITH found AS (
    SELECT category, nullif(spelling, 'nan') AS category_value, 1 AS weight
    FROM $feature_rows
    UNPIVOT INCLUDE NULLS (spelling FOR category IN (
        payment_type, authorization_status, transaction_status, order_status, order_channel,
        derived_delivery_state, amount_bucket))),
flags AS (
    FROM found
    UNION ALL SELECT DISTINCT category, NULL, 0 FROM found
    UNION ALL SELECT 'amount_bucket', unnest(['low', 'medium', 'high']), 0)
SELECT category,
    (row_number() OVER (
        PARTITION BY category
        ORDER BY CASE WHEN category = 'amount_bucket'
                THEN list_position(['low', 'medium', 'high'], category_value) END NULLS LAST,
            category_value NULLS LAST) - 1)::INT AS position,
    category_value, category || '_' || coalesce(category_value, 'nan') AS flag_name,
    sum(weight)::BIGINT AS row_count
FROM flags
GROUP BY category, category_value
