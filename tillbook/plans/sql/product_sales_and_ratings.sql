SELECT product_id, quantity_sold, total_revenue, avg_review_score, review_count FROM rated_sales
