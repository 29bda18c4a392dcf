-- Per payment and saved model, its ten numbers and its seven active flags, before any filling.
WITH payments AS MATERIALIZED (
    SELECT p.*, m.*,
        coalesce(payment_value, amount.fill_value) AS filled_amount
    FROM (
        SELECT row_number() OVER () AS row_no, t.*, o.*
        FROM $clean_transactions t LEFT JOIN $clean_orders o ON o.order_id = t.canonical_order_id) p
    JOIN risk_models m ON true
    JOIN model_terms amount ON amount.model_id = m.model_id AND amount.feature = 'payment_value'),
features AS (
    SELECT row_no, transaction_id, order_id, model_id, intercept, review_cutoff,
        order_purchase_timestamp,
        unnest(['payment_value', 'payment_total', 'payment_installments', 'payment_count',
            'delivery_delay_days', 'purchase_to_delivery_days', 'total_to_value_ratio',
            'is_delayed', 'purchase_hour', 'purchase_dow',
            'payment_type_' || coalesce(payment_type, 'nan'),
            'authorization_status_' || coalesce(authorization_status, 'nan'),
            'transaction_status_' || coalesce(transaction_status, 'nan'),
            'order_status_' || coalesce(order_status, 'nan'),
            'order_channel_' || coalesce(order_channel, 'nan'),
            'derived_delivery_state_' || coalesce(derived_delivery_state, 'nan'),
            'amount_bucket_' || CASE WHEN filled_amount <= low_edge THEN 'low'
                WHEN filled_amount <= high_edge THEN 'medium' ELSE 'high' END]) AS feature,
        unnest([payment_value, payment_total, payment_installments, payment_count,
            delivery_delay_days, purchase_to_delivery_days,
            payment_total / nullif(payment_value, 0), coalesce(delivery_delay_days > 0, false)::INT,
            hour(order_purchase_timestamp), isodow(order_purchase_timestamp) - 1,
            1, 1, 1, 1, 1, 1, 1]::DOUBLE[]) AS given
    FROM payments)
FROM features
