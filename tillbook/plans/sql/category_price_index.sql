WITH monthly AS (
    SELECT product_category_name, product_id, year, month, avg(ln(price)) AS level
    FROM item_facts
    WHERE product_id IS NOT NULL AND price > 0 AND year IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT m.product_category_name, m.year, m.month,
           count(before.level) AS matched_products, avg(m.level - before.level) AS change
    FROM monthly m LEFT JOIN monthly before
        ON m.product_id = before.product_id
        AND 12 * m.year + m.month = 12 * before.year + before.month + 1
    GROUP BY ALL
)
SELECT product_category_name, year, month, matched_products, exp(change) - 1 AS price_change,
       100 * exp(sum(coalesce(change, 0)) OVER (
           PARTITION BY product_category_name ORDER BY year, month
       )) AS price_index
FROM changes
