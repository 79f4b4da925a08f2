SELECT * FROM sales
ORDER BY quantity_sold DESC, total_revenue DESC NULLS LAST, product_id NULLS FIRST
LIMIT 50
