SELECT order_id, order_item_id, product_id, review_score, count(review_score) AS review_rows
FROM numbered_items LEFT JOIN scored_reviews USING (order_id)
GROUP BY row_no, order_id, order_item_id, product_id, review_score
