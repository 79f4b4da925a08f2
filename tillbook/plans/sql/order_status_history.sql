SELECT order_id, (row_number() OVER runs)::INTEGER AS version, order_status, changed_at AS valid_from,
       lead(changed_at) OVER runs AS valid_to, lead(changed_at) OVER runs IS NULL AS is_current
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM update_rows WHERE order_id IS NOT NULL)
    WINDOW changes AS (PARTITION BY order_id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER changes = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER changes
)
WINDOW runs AS (PARTITION BY order_id ORDER BY changed_at, update_id)
