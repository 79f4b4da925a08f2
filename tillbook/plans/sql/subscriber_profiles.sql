WITH bought AS (
    FROM each_order WHERE purchased_at IS NOT NULL
),
addresses AS (
    SELECT subscriber_id, customer_country, customer_city, customer_postal_code
    FROM customer_rows LEFT JOIN order_rows USING (customer_trx_id)
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subscriber_id
        ORDER BY order_purchase_timestamp DESC, customer_country, customer_city, customer_postal_code
    ) = 1
)
SELECT *,
       (SELECT count(*) FROM bought WHERE subscriber_id = a.subscriber_id) AS total_orders,
       (SELECT max(purchased_at) FROM bought WHERE subscriber_id = a.subscriber_id) AS last_purchased_at,
       (SELECT product_category_name FROM item_facts
        WHERE subscriber_id = a.subscriber_id AND purchased_at IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS favourite_category,
       (SELECT avg(review_score) FROM bought JOIN scored_reviews USING (order_id)
        WHERE subscriber_id = a.subscriber_id) AS avg_review_score
FROM addresses a
