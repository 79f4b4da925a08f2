SELECT p.order_id, purchased_at, review_id, review_score, review_creation_date AS reviewed_at
FROM (
    SELECT DISTINCT order_id, order_purchase_timestamp AS purchased_at
    FROM order_rows
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
) p LEFT JOIN scored_reviews r
  ON r.order_id = p.order_id
 AND review_creation_date BETWEEN purchased_at AND purchased_at + INTERVAL 720 HOURS
