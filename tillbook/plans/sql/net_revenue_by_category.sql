WITH current_rows AS (
    SELECT order_id, order_status, order_purchase_timestamp FROM winning_updates
    UNION ALL
    SELECT order_id, order_status, order_purchase_timestamp
    FROM order_rows ANTI JOIN winning_updates USING (order_id)
),
outcomes AS (
    SELECT order_id,
           CASE WHEN bool_or(order_status IN ('canceled', 'unavailable')) THEN 'called_off'
                WHEN bool_or(order_status = 'returned') THEN 'returned'
                ELSE 'kept' END AS outcome
    FROM current_rows
    GROUP BY order_id
    HAVING year(min(order_purchase_timestamp)) = 2024
)
SELECT product_category_name,
       coalesce(sum(revenue), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(revenue) FILTER (outcome = 'called_off'), 0)::DOUBLE AS called_off_revenue,
       coalesce(sum(revenue) FILTER (outcome = 'returned'), 0)::DOUBLE AS returned_revenue,
       coalesce(sum(revenue) FILTER (outcome = 'kept'), 0)::DOUBLE AS net_revenue,
       (called_off_revenue + returned_revenue) / nullif(gross_revenue, 0) AS lost_share
FROM item_facts JOIN outcomes USING (order_id)
GROUP BY product_category_name
