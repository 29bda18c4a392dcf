-- The columns and types that each kind of export should have.
SELECT 'orders' AS source, column_name, column_type FROM (DESCRIBE merchant_orders)
UNION ALL SELECT 'transactions', column_name, column_type FROM (DESCRIBE payment_transactions)
UNION ALL SELECT 'disputes', column_name, column_type FROM (DESCRIBE payment_disputes)
