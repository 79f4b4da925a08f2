SELECT dataset, "rows", len(names)::INTEGER AS "columns", array_to_string(names, ', ') AS column_list
FROM (
    SELECT 'Orders' AS dataset, (SELECT count(*) FROM shop_orders) AS "rows", list(column_name) AS names
    FROM (DESCRIBE shop_orders)
    UNION ALL
    SELECT 'Customer_List', (SELECT count(*) FROM customer_list), list(column_name)
    FROM (DESCRIBE customer_list)
    UNION ALL
    SELECT 'Order_Items', (SELECT count(*) FROM order_items), list(column_name)
    FROM (DESCRIBE order_items)
    UNION ALL
    SELECT 'Products', (SELECT count(*) FROM products), list(column_name)
    FROM (DESCRIBE products)
    UNION ALL
    SELECT 'Order_Reviews', (SELECT count(*) FROM order_reviews), list(column_name)
    FROM (DESCRIBE order_reviews)
)
