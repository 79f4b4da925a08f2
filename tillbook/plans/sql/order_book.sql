SELECT order_status, order_purchase_timestamp, order_id
FROM order_rows
ORDER BY order_status NULLS FIRST, order_purchase_timestamp DESC NULLS LAST, order_id NULLS FIRST
