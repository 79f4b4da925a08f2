SELECT CASE WHEN age BETWEEN 1 AND 120 THEN age // 10 * 10 END AS age_band, gender,
       count(*) AS total_orders, sum(revenue)::DOUBLE AS total_revenue,
       avg(revenue)::DOUBLE AS avg_order_value
FROM valued_orders
GROUP BY ALL
