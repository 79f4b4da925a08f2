SELECT order_id, approved_at, approved_at + INTERVAL 96 HOURS AS deadline, settled_at
FROM (
    SELECT order_id,
           min(changed_at) FILTER (order_status = 'approved') AS approved_at,
           min(changed_at) FILTER (
               order_status IN ('shipped', 'delivered', 'returned', 'canceled', 'unavailable')
           ) AS settled_at
    FROM update_rows
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE deadline < (SELECT max(changed_at) FROM update_rows) AND coalesce(settled_at > deadline, true)
