SELECT order_id, year(order_purchase_timestamp)::INTEGER AS year,
       month(order_purchase_timestamp)::INTEGER AS month
FROM order_rows
