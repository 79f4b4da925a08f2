WITH labels (column_name, spelling) AS (
    SELECT 'order_status', order_status FROM order_rows
    UNION ALL SELECT 'customer_country', customer_country FROM customer_rows
    UNION ALL SELECT 'customer_country_code', customer_country_code FROM customer_rows
    UNION ALL SELECT 'customer_city', customer_city FROM customer_rows
    UNION ALL SELECT 'gender', gender FROM customer_rows
    UNION ALL SELECT 'product_category_name', product_category_name FROM product_rows
)
SELECT column_name, spelling, count(*) AS total_rows,
       first_value(spelling) OVER (
           PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling
       ) AS usual_spelling
FROM labels
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
