SELECT product_category_name, count(*) AS total_items, avg(kg) AS avg_weight_kg,
       avg(freight_value)::DOUBLE AS avg_freight,
       sum(freight_value)::DOUBLE / sum(kg) AS freight_per_kg,
       CASE WHEN count(DISTINCT kg) > 1 AND count(DISTINCT freight_value) > 1
            THEN corr(kg, freight_value) END AS weight_freight_correlation
FROM item_facts
WHERE kg > 0 AND freight_value >= 0
GROUP BY product_category_name
