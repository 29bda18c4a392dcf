WITH numbers AS (
    SELECT transaction_id, order_id, dispute_id, is_disputed,
        [payment_value, payment_total, payment_installments, payment_count, delivery_delay_days,
            purchase_to_delivery_days, total_to_value_ratio, is_delayed, purchase_hour,
            purchase_dow]::DOUBLE[] AS given
    FROM $feature_rows),
medians AS (
    SELECT list(middle ORDER BY place) AS middles
    FROM (
        SELECT place, median(v) AS middle
        FROM (SELECT unnest(range(10)) AS place, unnest(given) AS v FROM numbers)
        GROUP BY place))
SELECT transaction_id, order_id, dispute_id, is_disputed, filled[1] AS payment_value,
    filled[2] AS payment_total, filled[3] AS payment_installments, filled[4] AS payment_count,
    filled[5] AS delivery_delay_days, filled[6] AS purchase_to_delivery_days,
    filled[7] AS total_to_value_ratio, filled[8] AS is_delayed, filled[9] AS purchase_hour,
    filled[10] AS purchase_dow, (list_count(filled) - list_count(given))::INT AS filled_count
FROM (
    SELECT *, list_transform(given, lambda v, place: coalesce(v, middles[place])) AS filled
    FROM (SELECT *, (FROM medians) AS middles FROM numbers))
