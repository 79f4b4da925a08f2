SELECT order_id, purchased_at,
       (SELECT count(*) FROM items i WHERE i.order_id = o.order_id) AS total_items,
       (SELECT count(DISTINCT product_id) FROM items i WHERE i.order_id = o.order_id) AS total_products,
       (SELECT count(DISTINCT seller_id) FROM items i WHERE i.order_id = o.order_id) AS total_sellers,
       revenue::DOUBLE AS order_value,
       (SELECT count(*) FROM scored_reviews r WHERE r.order_id = o.order_id) AS review_count,
       (SELECT review_score FROM scored_reviews r WHERE r.order_id = o.order_id
        ORDER BY review_answer_timestamp DESC NULLS LAST, review_score LIMIT 1) AS latest_score
FROM valued_orders o
