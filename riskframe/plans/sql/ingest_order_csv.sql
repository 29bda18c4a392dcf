SELECT file_name, record_no, outcome,
    v['order_id']::BIGINT AS order_id,
    v['customer_id']::BIGINT AS customer_id,
    v['merchant_id']::BIGINT AS merchant_id,
    v['order_status'] AS order_status,
    v['order_channel'] AS order_channel,
    v['derived_delivery_state'] AS derived_delivery_state,
    v['order_purchase_timestamp']::TIMESTAMP AS order_purchase_timestamp,
    v['order_approved_at']::TIMESTAMP AS order_approved_at,
    v['order_delivered_carrier_date']::TIMESTAMP AS order_delivered_carrier_date,
    v['order_delivered_customer_date']::TIMESTAMP AS order_delivered_customer_date,
    v['order_estimated_delivery_date']::TIMESTAMP AS order_estimated_delivery_date,
    v['delivery_delay_days']::DOUBLE AS delivery_delay_days,
    v['purchase_to_delivery_days']::DOUBLE AS purchase_to_delivery_days,
    v['payment_total']::DOUBLE AS payment_total,
    v['payment_count']::BIGINT AS payment_count
FROM $checked_records
WHERE source = 'orders'
