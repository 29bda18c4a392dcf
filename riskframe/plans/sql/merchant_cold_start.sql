SELECT count(*) AS order_rows,
    count(*) FILTER (merchant_previous_order_count = 0) AS cold_start_rows,
    count(*) FILTER (merchant_id IS NULL) AS unknown_merchant_rows,
    cold_start_rows / nullif(order_rows, 0) AS cold_start_share
FROM $merchant_timeline
