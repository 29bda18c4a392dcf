-- Each order row with whether any dispute names it.
SELECT o.*,
    EXISTS (FROM payment_disputes d WHERE d.canonical_order_id = o.order_id)::INT AS is_disputed
FROM merchant_orders o
