SELECT count(*) AS invalid_reviews
FROM review_rows
WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5
