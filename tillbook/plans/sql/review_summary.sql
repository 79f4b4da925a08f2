SELECT count(*) AS valid_reviews,
       (20000 * sum(review_score) + count(*)) // (2 * count(*)) / 10000 AS overall_avg_score,
       (SELECT count(*) FROM review_rows) - count(*) AS invalid_reviews
FROM scored_reviews
