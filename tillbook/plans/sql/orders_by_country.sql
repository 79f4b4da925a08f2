SELECT customer_country, customer_country_code, count(DISTINCT order_id) AS total_orders
FROM order_rows JOIN customer_rows USING (customer_trx_id)
GROUP BY ALL
ORDER BY total_orders DESC, customer_country NULLS FIRST, customer_country_code NULLS FIRST
