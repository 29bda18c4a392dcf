-- The orders with NaN as null.
SELECT * REPLACE (
    if(isnan(delivery_delay_days), NULL, delivery_delay_days) AS delivery_delay_days,
    if(isnan(purchase_to_delivery_days), NULL, purchase_to_delivery_days)
        AS purchase_to_delivery_days,
    if(isnan(payment_total), NULL, payment_total) AS payment_total)
FROM merchant_orders
