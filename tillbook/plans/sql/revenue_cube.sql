SELECT year, customer_country, product_category_name,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       count(*) AS total_items_sold,
       count(DISTINCT order_id) AS total_orders
FROM item_facts
WHERE purchased_at IS NOT NULL
GROUP BY CUBE (year, customer_country, product_category_name)
HAVING count(*) > 0
