SELECT date_trunc('month', joined)::DATE AS subscribe_month, count(*) AS subscribers,
       count(ordered) AS converted, count(ordered) / count(*) AS conversion_rate,
       avg(ordered - joined) FILTER (ordered >= joined) AS avg_days_to_first_order
FROM (
    SELECT min(subscribe_date) AS joined, min(first_order_date) AS ordered
    FROM customer_rows
    WHERE subscriber_id IS NOT NULL
    GROUP BY subscriber_id
)
GROUP BY 1
