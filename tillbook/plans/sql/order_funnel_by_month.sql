SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month,
       count(*) AS total_orders,
       count(approved_at) AS approved_orders,
       count(handed_over_at) AS shipped_orders,
       count(delivered_at) AS delivered_orders,
       avg(epoch(approved_at - purchased_at)) FILTER (approved_at >= purchased_at) / 3600
           AS avg_hours_to_approve,
       avg(epoch(handed_over_at - approved_at)) FILTER (handed_over_at >= approved_at) / 3600
           AS avg_hours_to_ship,
       avg(epoch(delivered_at - handed_over_at)) FILTER (delivered_at >= handed_over_at) / 3600
           AS avg_hours_to_deliver
FROM each_order
WHERE purchased_at IS NOT NULL
GROUP BY 1, 2
