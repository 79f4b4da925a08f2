WITH sold AS (
    SELECT seller_id, purchased_at::DATE AS day, order_id, coalesce(revenue, 0) AS revenue FROM item_facts
)
SELECT seller_id, days.day,
       (sum(revenue) FILTER (sold.day = days.day))::DOUBLE AS day_revenue,
       sum(revenue)::DOUBLE AS revenue_30d,
       count(DISTINCT order_id) AS orders_30d
FROM (SELECT DISTINCT seller_id, day FROM sold) days JOIN sold USING (seller_id)
WHERE sold.day BETWEEN days.day - 29 AND days.day
GROUP BY 1, 2
