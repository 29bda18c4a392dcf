WITH dated AS MATERIALIZED (
    SELECT *, if(order_purchase_timestamp < '2025-01-01', NULL,
        date_trunc('month', order_purchase_timestamp)::DATE) AS purchase_month,
        regexp_extract(feature, '^(payment_type|authorization_status|transaction_status|'
            || 'order_status|order_channel|derived_delivery_state|amount_bucket)') AS category
    FROM (
        SELECT order_purchase_timestamp, feature, coalesce(given, fill_value) AS number
        FROM $model_inputs LEFT JOIN model_terms USING (model_id, feature)
        WHERE model_id = (SELECT max(model_id) FROM risk_models)
        UNION ALL
        SELECT order_purchase_timestamp, 'risk_score', risk_score
        FROM $scored_terms WHERE feature = 'payment_value')
    WHERE order_purchase_timestamp IS NOT NULL),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(number ORDER BY number) AS sorted FROM dated
        WHERE purchase_month IS NULL GROUP BY feature)),
shares AS (
    SELECT purchase_month, name, bin, sum(count(*)) OVER own AS size, count(*) / size AS share
    FROM (
        SELECT purchase_month, if(category = '', feature, category) AS name,
            if(category = '', len([e FOR e IN edges IF e < number])::VARCHAR, feature) AS bin
        FROM dated LEFT JOIN deciles USING (feature))
    GROUP BY purchase_month, name, bin WINDOW own AS (PARTITION BY purchase_month, name)),
grid AS (
    SELECT DISTINCT m.purchase_month, name, b.bin, m.size AS month_rows
    FROM shares m JOIN shares b USING (name) WHERE m.purchase_month IS NOT NULL),
compared AS (
    SELECT grid.*, b.size, greatest(m.share, 0.0001) AS p, greatest(b.share, 0.0001) AS q
    FROM grid LEFT JOIN shares m USING (purchase_month, name, bin)
    LEFT JOIN (FROM shares WHERE purchase_month IS NULL) b USING (name, bin))
SELECT purchase_month, name AS feature, max(size)::BIGINT AS baseline_rows,
    month_rows::BIGINT AS month_rows, sum((p - q) * ln(p / q)) AS psi
FROM compared GROUP BY purchase_month, name, month_rows HAVING baseline_rows > 0
