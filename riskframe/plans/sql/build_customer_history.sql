WITH timeline AS $clean_orders
SELECT * EXCLUDE (customer_id) FROM $customer_features
