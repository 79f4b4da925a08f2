WITH in_year AS (
    SELECT order_id FROM order_rows WHERE year(order_purchase_timestamp) = 2024
),
subtotals (position, step, units, revenue) AS (
    SELECT 1, 'all_items', count(*), sum(revenue) FROM items
    UNION ALL
    SELECT 2, 'unknown_order', count(*), sum(revenue) FROM items JOIN each_order USING (order_id)
    UNION ALL
    SELECT 3, 'undated_order', count(*), sum(revenue) FROM item_facts WHERE year IS NOT NULL
    UNION ALL
    SELECT 4, 'other_years', count(*), sum(revenue) FROM items SEMI JOIN in_year USING (order_id)
    UNION ALL
    SELECT 5, 'repeated_order_rows', count(*), sum(revenue) FROM items JOIN in_year USING (order_id)
    UNION ALL
    SELECT 6, 'repeated_product_rows', count(*), sum(revenue)
    FROM items JOIN in_year USING (order_id) LEFT JOIN product_rows USING (product_id)
)
SELECT position, step,
       units - lag(units, 1, 0) OVER steps AS units,
       (coalesce(revenue, 0) - coalesce(lag(revenue) OVER steps, 0))::DOUBLE AS revenue
FROM subtotals
WINDOW steps AS (ORDER BY position)
UNION ALL
SELECT 7, 'reported', units, coalesce(revenue, 0)::DOUBLE FROM subtotals WHERE position = 6
