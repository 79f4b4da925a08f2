SELECT word, count(*) AS total_reviews, avg(review_score) AS avg_score,
       avg((review_score <= 2)::INTEGER) AS low_score_share
FROM (
    SELECT review_score, unnest(list_distinct(regexp_extract_all(
               lower(concat_ws(' ', review_comment_title_en, review_comment_message_en)), '\p{L}+'
           ))) AS word
    FROM scored_reviews
)
GROUP BY word
HAVING count(*) >= 5
