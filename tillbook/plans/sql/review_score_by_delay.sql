SELECT (delivered_at::DATE - promised_at::DATE)::INTEGER AS delay_days,
       count(*) AS total_reviews, avg(review_score) AS avg_score,
       avg((review_score <= 2)::INTEGER) AS low_score_share
FROM scored_reviews JOIN each_order USING (order_id)
GROUP BY ALL
