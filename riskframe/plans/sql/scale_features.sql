WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, transaction_id, order_id, dispute_id,
        CASE WHEN order_purchase_timestamp < '2025-07-01' THEN 'train' ELSE 'test' END AS split,
        [payment_value, payment_total, payment_installments, payment_count, delivery_delay_days,
            purchase_to_delivery_days]::DOUBLE[] AS given
    FROM $build_joined_dataset),
filled AS (
    SELECT row_no, split, place, coalesce(v, median(v) OVER (PARTITION BY place)) AS v
    FROM (SELECT row_no, split, unnest(range(6)) AS place, unnest(given) AS v FROM numbered)),
scales AS (
    SELECT place, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS scale
    FROM filled WHERE split = 'train' GROUP BY place),
scaled AS (
    SELECT row_no, list((v - mean) / scale ORDER BY place) AS z
    FROM filled LEFT JOIN scales USING (place) GROUP BY row_no)
SELECT transaction_id, order_id, dispute_id, split, z[1] AS payment_value, z[2] AS payment_total,
    z[3] AS payment_installments, z[4] AS payment_count, z[5] AS delivery_delay_days,
    z[6] AS purchase_to_delivery_days
FROM numbered JOIN scaled USING (row_no)
