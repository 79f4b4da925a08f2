SELECT review_score, count(*) AS total_reviews, avg(review_score) AS avg_score
FROM scored_reviews
GROUP BY review_score
ORDER BY review_score
