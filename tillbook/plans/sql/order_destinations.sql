SELECT order_id, customer_trx_id, customer_country, customer_country_code, count(*) AS customer_rows
FROM (SELECT *, row_number() OVER () AS row_no FROM order_rows)
JOIN customer_rows USING (customer_trx_id)
GROUP BY row_no, order_id, customer_trx_id, customer_country, customer_country_code
