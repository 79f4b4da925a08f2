SELECT customer_country, count(*) AS delivered_orders, avg(duration) AS avg_days,
       list_sort(list(duration))[(count(*) + 1) // 2]::INTEGER AS median_days,
       list_sort(list(duration))[(9 * count(*) + 9) // 10]::INTEGER AS p90_days,
       avg((delivered_at::DATE > promised_at::DATE)::INTEGER) AS late_share
FROM (SELECT *, delivered_at::DATE - purchased_at::DATE AS duration FROM each_order)
WHERE duration >= 0
GROUP BY customer_country
