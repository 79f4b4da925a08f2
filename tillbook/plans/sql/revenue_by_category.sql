SELECT coalesce(product_category_name, 'Unknown') AS product_category_name,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       count(*) AS total_items_sold,
       count(DISTINCT order_id) AS total_orders
FROM order_rows JOIN items USING (order_id) LEFT JOIN product_rows USING (product_id)
WHERE year(order_purchase_timestamp) = 2024
GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, 1
