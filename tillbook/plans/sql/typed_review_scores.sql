SELECT review_id, order_id, review_score FROM review_rows
