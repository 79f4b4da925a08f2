SELECT review_score, count(*) AS total_reviews,
       count(review_comment_title_en) AS with_title,
       count(review_comment_message_en) AS with_message
FROM scored_reviews
GROUP BY review_score
