WITH linked AS (
    SELECT 'orders_to_customers' AS link, customer_trx_id AS id,
           (SELECT count(*) FROM customer_rows t WHERE t.customer_trx_id = s.customer_trx_id) AS hits
    FROM order_rows s
    UNION ALL
    SELECT 'orders_to_items', order_id, (SELECT count(*) FROM items t WHERE t.order_id = s.order_id)
    FROM order_rows s
    UNION ALL
    SELECT 'items_to_orders', order_id, (SELECT count(*) FROM order_rows t WHERE t.order_id = s.order_id)
    FROM items s
    UNION ALL
    SELECT 'reviews_to_orders', order_id, (SELECT count(*) FROM order_rows t WHERE t.order_id = s.order_id)
    FROM review_rows s
    UNION ALL
    SELECT 'items_to_products', product_id,
           (SELECT count(*) FROM product_rows t WHERE t.product_id = s.product_id)
    FROM items s
)
SELECT link, count(hits) AS source_rows,
       count(hits) FILTER (id IS NULL) AS null_key_rows,
       count(id) FILTER (hits = 0) AS unmatched_rows,
       count(id) FILTER (hits = 1) AS single_match_rows,
       count(id) FILTER (hits > 1) AS multi_match_rows,
       coalesce(sum(hits), 0)::BIGINT AS joined_rows
FROM unnest([
    'orders_to_customers', 'orders_to_items', 'items_to_orders', 'reviews_to_orders', 'items_to_products'
]) AS l(link) LEFT JOIN linked USING (link)
GROUP BY link
