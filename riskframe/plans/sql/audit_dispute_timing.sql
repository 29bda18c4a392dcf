SELECT count(*) AS total,
    count(*) FILTER (order_delivered_customer_date IS NULL) AS missing_delivery,
    missing_delivery / nullif(total, 0) AS missing_share,
    count(delivery) AS both_dates,
    count(*) FILTER (delivery > 0) AS before_delivery,
    count(*) FILTER (delivery = 0) AS at_delivery,
    count(*) FILTER (delivery < 0) AS after_delivery,
    before_delivery / nullif(both_dates, 0) AS before_share,
    at_delivery / nullif(both_dates, 0) AS at_share,
    after_delivery / nullif(both_dates, 0) AS after_share,
    avg(delivery) AS delivery_gap_mean,
    stddev_samp(delivery) AS delivery_gap_std,
    min(delivery) AS delivery_gap_min,
    quantile_cont(delivery, 0.25) AS delivery_gap_p25,
    quantile_cont(delivery, 0.5) AS delivery_gap_p50,
    quantile_cont(delivery, 0.75) AS delivery_gap_p75,
    max(delivery) AS delivery_gap_max,
    count(purchase) AS purchase_gap_count,
    avg(purchase) AS purchase_gap_mean,
    stddev_samp(purchase) AS purchase_gap_std,
    min(purchase) AS purchase_gap_min,
    quantile_cont(purchase, 0.25) AS purchase_gap_p25,
    quantile_cont(purchase, 0.5) AS purchase_gap_p50,
    quantile_cont(purchase, 0.75) AS purchase_gap_p75,
    max(purchase) AS purchase_gap_max,
    count(*) FILTER (purchase < 0) AS before_purchase
FROM (
    SELECT *, days_delivery_minus_dispute AS delivery, days_dispute_minus_purchase AS purchase
    FROM $dispute_timeline)
