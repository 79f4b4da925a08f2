WITH ranked AS (
    SELECT year, month, seller_id,
           coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
           count(DISTINCT order_id) AS total_orders,
           (dense_rank() OVER (
               PARTITION BY year, month
               ORDER BY coalesce(sum(revenue), 0) DESC, count(DISTINCT order_id) DESC
           ))::INTEGER AS rank
    FROM item_facts
    WHERE purchased_at IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY year, month, seller_id
)
SELECT this.*, earlier.rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier
  ON this.seller_id = earlier.seller_id
 AND this.year * 12 + this.month - 1 = earlier.year * 12 + earlier.month
