SELECT subscriber_id, total_orders, revenue::DOUBLE / total_orders AS avg_order_value,
       (last_day - first_day) / nullif(total_orders - 1, 0) AS avg_days_between_orders,
       CASE WHEN total_orders = 1 THEN 'one_time'
            WHEN avg_days_between_orders <= 60 THEN 'frequent'
            ELSE 'occasional' END AS segment,
       revenue >= 150 * total_orders AS high_value
FROM each_buyer
