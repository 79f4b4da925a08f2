SELECT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date
FROM order_rows
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
