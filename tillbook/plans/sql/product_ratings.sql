SELECT product_id, avg_review_score, review_count FROM rated_sales
