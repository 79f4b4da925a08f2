SELECT 'Orders' AS dataset, count(*) AS "rows" FROM shop_orders
UNION ALL SELECT 'Customer_List', count(*) FROM customer_list
UNION ALL SELECT 'Order_Items', count(*) FROM order_items
UNION ALL SELECT 'Products', count(*) FROM products
UNION ALL SELECT 'Order_Reviews', count(*) FROM order_reviews
