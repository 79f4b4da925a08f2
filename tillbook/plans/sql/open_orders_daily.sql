WITH spans AS (
    SELECT purchased_at::DATE AS opens,
           CASE WHEN delivered_at IS NOT NULL THEN greatest(purchased_at, delivered_at)::DATE END AS closes
    FROM each_order
    ANTI JOIN (FROM order_rows WHERE order_status IN ('canceled', 'unavailable')) USING (order_id)
    WHERE purchased_at IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY))::DATE
               AS day
    FROM spans
)
SELECT day,
       (SELECT count(*) FROM spans WHERE opens = day) AS opened_orders,
       (SELECT count(*) FROM spans WHERE closes = day) AS closed_orders,
       (SELECT count(*) FROM spans WHERE opens <= day AND coalesce(closes > day, true)) AS open_orders
FROM calendar
