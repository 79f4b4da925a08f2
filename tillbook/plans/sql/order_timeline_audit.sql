SELECT order_id, step, lag(step) OVER sequence AS previous_step,
       date_diff('second', reached_at, lag(reached_at) OVER sequence) AS seconds_early
FROM (
    SELECT source_row, order_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['purchase', 'approval', 'handover', 'delivery']) AS step,
           unnest([order_purchase_timestamp, order_approved_at,
                   order_delivered_carrier_date, order_delivered_customer_date]) AS reached_at
    FROM (SELECT *, row_number() OVER () AS source_row FROM order_rows)
)
WHERE reached_at IS NOT NULL
WINDOW sequence AS (PARTITION BY source_row ORDER BY place)
QUALIFY seconds_early > 0
