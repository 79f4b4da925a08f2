SELECT 'Total Orders' AS metric, count(*) AS value FROM (SELECT DISTINCT order_id FROM order_rows)
UNION ALL SELECT 'Total Customers', count(*) FROM (SELECT DISTINCT customer_trx_id FROM customer_rows)
UNION ALL SELECT 'Total Sellers', count(*) FROM (SELECT DISTINCT seller_id FROM items)
