WITH held AS (SELECT product_id, count(*) AS baskets FROM basket_members GROUP BY product_id)
SELECT product_a, product_b, pair_orders,
       pair_orders / a.baskets AS confidence_a_to_b,
       pair_orders / b.baskets AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.baskets * b.baskets) AS lift
FROM product_links JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 2
