WITH raw_cells AS (
    SELECT 'Orders' AS dataset, column_name, text
    FROM shop_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date))
    UNION ALL
    SELECT 'Customer_List', column_name, text
    FROM customer_list UNPIVOT INCLUDE NULLS (text FOR column_name IN (subscribe_date, first_order_date))
    UNION ALL
    SELECT 'Order_Items', column_name, text
    FROM order_items UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        shipping_limit_date, price, freight_value))
    UNION ALL
    SELECT 'Products', column_name, text
    FROM products UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        product_weight_gr, product_length_cm, product_height_cm, product_width_cm))
    UNION ALL
    SELECT 'Order_Reviews', column_name, text
    FROM order_reviews UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        review_score, review_creation_date, review_answer_timestamp))
),
typed_counts AS (
    UNPIVOT (
        SELECT 'Orders' AS dataset, count(COLUMNS('_(timestamp|at|date)$')) FROM order_rows
        UNION ALL BY NAME
        SELECT 'Customer_List' AS dataset, count(COLUMNS('_date$')) FROM customer_rows
        UNION ALL BY NAME
        SELECT 'Order_Items' AS dataset, count(COLUMNS('_date$|price|freight')) FROM item_rows
        UNION ALL BY NAME
        SELECT 'Products' AS dataset, count(COLUMNS('_(gr|cm)$')) FROM product_rows
        UNION ALL BY NAME
        SELECT 'Order_Reviews' AS dataset, count(COLUMNS('_(score|date|timestamp)$')) FROM review_rows
    ) ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE typed_values
)
SELECT t.dataset, t.column_name,
       count(r.dataset) - count(nullif(text, '')) AS missing_values,
       count(nullif(text, '')) - typed_values AS unreadable_values,
       typed_values
FROM typed_counts t LEFT JOIN raw_cells r ON r.dataset = t.dataset AND r.column_name = t.column_name
GROUP BY t.dataset, t.column_name, typed_values
