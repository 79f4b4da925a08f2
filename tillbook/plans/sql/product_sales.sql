SELECT product_id, quantity_sold, total_revenue FROM sales
