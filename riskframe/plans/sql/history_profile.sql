SELECT feature, count(v) AS value_count, count(*) - count(v) AS null_count, avg(v) AS mean,
    stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS maximum
FROM (
    FROM (SELECT COLUMNS(* EXCLUDE (order_id))::DOUBLE FROM $build_customer_history)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS(* EXCLUDE (order_id))::DOUBLE FROM $build_merchant_history)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*))))
GROUP BY feature
