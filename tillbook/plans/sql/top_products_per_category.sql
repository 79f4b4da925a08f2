SELECT product_category_name,
       (row_number() OVER (
           PARTITION BY product_category_name
           ORDER BY count(*) DESC, coalesce(sum(revenue), 0) DESC, product_id
       ))::INTEGER AS position,
       product_id,
       count(*) AS quantity_sold,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY product_category_name) AS unit_share
FROM item_facts
WHERE product_id IS NOT NULL
GROUP BY product_category_name, product_id
QUALIFY position <= 5
