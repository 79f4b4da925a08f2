WITH shipments AS (
    SELECT seller_id, order_id, min(handed_over_at)::DATE > min(shipping_limit_date)::DATE AS late
    FROM item_facts
    WHERE seller_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY seller_id, order_id
)
SELECT *
FROM (
    SELECT seller_id, count(*) AS total_orders, count(late) AS judged_orders,
           count(*) FILTER (late) AS late_orders, avg(late::INTEGER) AS late_share
    FROM shipments
    GROUP BY seller_id
) JOIN (
    SELECT seller_id, count(review_score) AS review_count, avg(review_score) AS avg_review_score
    FROM shipments LEFT JOIN scored_reviews USING (order_id)
    GROUP BY seller_id
) USING (seller_id)
