SELECT seller_id, count(DISTINCT product_id) AS total_products FROM items GROUP BY seller_id
