SELECT product_id, revenue::DOUBLE AS total_revenue, through::DOUBLE / overall AS cumulative_share,
       CASE WHEN (through - tied) * 100 < overall * 80 THEN 'A'
            WHEN (through - tied) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC) AS through,
           sum(revenue) OVER (PARTITION BY revenue) AS tied, sum(revenue) OVER () AS overall
    FROM (SELECT product_id, sum(revenue) AS revenue FROM items GROUP BY product_id)
    WHERE product_id IS NOT NULL AND revenue > 0
)
