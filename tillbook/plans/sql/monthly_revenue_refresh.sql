WITH states AS (
    SELECT false AS updated, order_id, purchased_at FROM each_order
    UNION ALL SELECT true, order_id, purchased_at FROM each_order ANTI JOIN winning_updates USING (order_id)
    UNION ALL SELECT true, order_id, order_purchase_timestamp FROM winning_updates
)
SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month,
       count(DISTINCT order_id) FILTER (NOT updated) AS orders_before,
       count(DISTINCT order_id) FILTER (updated) AS orders_after,
       coalesce(sum(revenue) FILTER (NOT updated), 0)::DOUBLE AS revenue_before,
       coalesce(sum(revenue) FILTER (updated), 0)::DOUBLE AS revenue_after
FROM states LEFT JOIN items USING (order_id)
WHERE purchased_at IS NOT NULL
GROUP BY 1, 2
