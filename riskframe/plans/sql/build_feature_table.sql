SELECT transaction_id, order_id, dispute_id, is_disputed, payment_value, amount_bucket,
    total_to_value_ratio, is_delayed, purchase_hour, purchase_dow,
    ['payment_type_' || coalesce(payment_type, 'nan'),
        'authorization_status_' || coalesce(authorization_status, 'nan'),
        'transaction_status_' || coalesce(transaction_status, 'nan'),
        'order_status_' || coalesce(order_status, 'nan'),
        'order_channel_' || coalesce(order_channel, 'nan'),
        'derived_delivery_state_' || coalesce(derived_delivery_state, 'nan'),
        'amount_bucket_' || amount_bucket] AS active_flags
FROM $feature_rows
