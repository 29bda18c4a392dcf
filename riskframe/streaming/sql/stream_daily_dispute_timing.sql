SELECT dispute_opened_at::DATE AS opened_day, count(*) AS total,
    count(*) FILTER (timing = 'before_delivery') AS before_delivery,
    count(*) FILTER (timing = 'at_delivery') AS at_delivery,
    count(*) FILTER (timing = 'after_delivery') AS after_delivery,
    count(*) FILTER (timing = 'unknown') AS missing_delivery,
    count(*) FILTER (dispute_opened_at < order_purchase_timestamp) AS before_purchase
FROM $dispute_timeline
WHERE dispute_opened_at IS NOT NULL
GROUP BY opened_day
