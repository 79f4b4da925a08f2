SELECT date_trunc('hour', changed_at) AS hour_start, order_status,
       count(DISTINCT update_id) FILTER (received_at <= changed_at + INTERVAL 24 HOURS) AS changes,
       count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_changes
FROM update_rows
GROUP BY 1, 2
