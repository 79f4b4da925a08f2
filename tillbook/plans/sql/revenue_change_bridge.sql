WITH by_product AS (
    SELECT product_category_name,
           count(*) FILTER (year = 2023) AS units_before,
           count(*) FILTER (year = 2024) AS units_after,
           sum(revenue) FILTER (year = 2023) AS earlier,
           sum(revenue) FILTER (year = 2024) AS later
    FROM item_facts
    WHERE revenue IS NOT NULL AND year IN (2023, 2024)
    GROUP BY product_category_name, product_id
)
SELECT product_category_name,
       coalesce(sum(earlier), 0)::DOUBLE AS revenue_before,
       coalesce(sum(later), 0)::DOUBLE AS revenue_after,
       coalesce(sum((units_after - units_before) * earlier / units_before) FILTER (units_after > 0), 0)
           AS volume_effect,
       coalesce(sum((later / units_after - earlier / units_before) * units_after), 0) AS price_effect,
       coalesce(sum(later) FILTER (units_before = 0), 0)::DOUBLE AS new_effect,
       coalesce(-sum(earlier) FILTER (units_after = 0), 0)::DOUBLE AS dropped_effect
FROM by_product
GROUP BY ALL
