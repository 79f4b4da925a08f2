WITH used (dataset, column_name, id) AS (
    SELECT 'Orders', 'customer_trx_id', customer_trx_id FROM order_rows
    UNION ALL SELECT 'Order_Items', 'order_id', order_id FROM item_rows
    UNION ALL SELECT 'Order_Items', 'product_id', product_id FROM item_rows
    UNION ALL SELECT 'Order_Reviews', 'order_id', order_id FROM review_rows
),
defined (column_name, id) AS (
    SELECT 'customer_trx_id', customer_trx_id FROM customer_rows
    UNION SELECT 'order_id', order_id FROM order_rows
    UNION SELECT 'product_id', product_id FROM product_rows
)
SELECT dataset, u.column_name, u.id AS unmatched_id, total_rows, min(d.id) AS suggested_id
FROM (SELECT *, count(*) AS total_rows FROM used GROUP BY ALL) u
JOIN defined d
    ON u.column_name = d.column_name AND lower(trim(u.id, ' ')) = lower(trim(d.id, ' '))
GROUP BY dataset, u.column_name, u.id, total_rows
HAVING NOT bool_or(u.id = d.id)
