SELECT * EXCLUDE (merchant_id, order_purchase_timestamp) FROM $merchant_timeline
