SELECT 'Total Orders' AS metric, count(DISTINCT order_id) AS without_null,
       count(DISTINCT coalesce(order_id, '')) AS with_null
FROM order_rows
UNION ALL
SELECT 'Total Customers', count(DISTINCT customer_trx_id), count(DISTINCT coalesce(customer_trx_id, ''))
FROM customer_rows
UNION ALL
SELECT 'Total Sellers', count(DISTINCT seller_id), count(DISTINCT coalesce(seller_id, ''))
FROM items
