SELECT order_status, count(*) AS order_rows FROM order_rows GROUP BY order_status
