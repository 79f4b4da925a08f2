SELECT * FROM scorecard
ORDER BY quantity_sold DESC, total_revenue DESC NULLS LAST, product_id NULLS FIRST, product_category_name
