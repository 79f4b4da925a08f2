WITH dated AS (
    SELECT date_trunc('month', purchased_at) AS month_start, revenue FROM valued_orders
),
months AS (
    SELECT month_start, count(revenue) AS total_orders, coalesce(sum(revenue), 0) AS revenue
    FROM (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
        FROM dated
    ) LEFT JOIN dated USING (month_start)
    GROUP BY month_start
)
SELECT year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month, total_orders,
       revenue::DOUBLE AS total_revenue,
       revenue::DOUBLE / nullif(lag(revenue, 1) OVER (ORDER BY month_start), 0) - 1 AS month_growth,
       revenue::DOUBLE / nullif(lag(revenue, 12) OVER (ORDER BY month_start), 0) - 1 AS year_growth,
       (sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start))::DOUBLE
           AS year_to_date_revenue
FROM months
