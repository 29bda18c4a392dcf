SELECT o.*, 'kept' AS action, NULL::BIGINT AS update_id
FROM $clean_orders o ANTI JOIN order_updates u ON u.order_id = o.order_id
UNION ALL
SELECT * EXCLUDE (update_id, exported_at),
    if(order_id IN (SELECT order_id FROM merchant_orders), 'updated', 'inserted'), update_id
FROM $winning_updates
