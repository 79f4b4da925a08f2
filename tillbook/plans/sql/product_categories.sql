SELECT product_id, coalesce(product_category_name, 'Unknown') AS product_category_name FROM product_rows
