SELECT order_id, order_status, order_purchase_timestamp
FROM order_rows
WHERE year(order_purchase_timestamp) = 2024
