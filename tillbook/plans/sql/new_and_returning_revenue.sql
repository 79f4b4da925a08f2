WITH purchases AS (
    SELECT o.*, date_trunc('month', purchased_at) = date_trunc('month', first_day) AS is_new
    FROM valued_orders o JOIN each_buyer USING (subscriber_id)
    WHERE purchased_at IS NOT NULL
)
SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month,
       count(DISTINCT subscriber_id) FILTER (is_new) AS new_buyers,
       count(DISTINCT subscriber_id) FILTER (NOT is_new) AS returning_buyers,
       coalesce(sum(revenue) FILTER (is_new), 0)::DOUBLE AS new_revenue,
       coalesce(sum(revenue) FILTER (NOT is_new), 0)::DOUBLE AS returning_revenue
FROM purchases
GROUP BY 1, 2
