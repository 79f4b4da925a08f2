SELECT year(review_creation_date)::INTEGER AS year, month(review_creation_date)::INTEGER AS month,
       count(*) AS total_reviews, avg(review_score) AS avg_score,
       avg((review_score <= 2)::INTEGER) AS low_score_share
FROM scored_reviews
GROUP BY ALL
