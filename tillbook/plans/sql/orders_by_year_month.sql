SELECT year(order_purchase_timestamp)::INTEGER AS year,
       month(order_purchase_timestamp)::INTEGER AS month,
       count(DISTINCT order_id) AS total_orders
FROM order_rows
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
ORDER BY year, month DESC
