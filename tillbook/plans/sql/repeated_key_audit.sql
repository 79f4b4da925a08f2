WITH keyed AS (
    SELECT 'Orders' AS dataset, order_id AS id, 0 AS part, md5(to_json(t)) AS content
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\0' FROM shop_orders) t
    UNION ALL
    SELECT 'Customer_List', customer_trx_id, 0, md5(to_json(t))
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\0' FROM customer_list) t
    UNION ALL
    SELECT 'Order_Items', order_id, order_item_id::INTEGER, md5(to_json(t))
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\0' FROM order_items) t
    UNION ALL
    SELECT 'Products', product_id, 0, md5(to_json(t))
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\0' FROM products) t
    UNION ALL
    SELECT 'Order_Reviews', review_id, 0, md5(to_json(t))
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\0' FROM order_reviews) t
),
per_key AS (
    SELECT dataset, id IS NOT NULL AND part IS NOT NULL AS has_key,
           count(*) AS copies, count(DISTINCT content) AS variants
    FROM keyed
    GROUP BY dataset, id, part
)
SELECT dataset,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (NOT has_key), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (has_key) AS distinct_keys,
       count(*) FILTER (has_key AND copies > 1) AS repeated_keys,
       count(*) FILTER (has_key AND variants > 1) AS conflicting_keys,
       coalesce(max(copies) FILTER (has_key), 0) AS max_rows_per_key
FROM unnest(['Orders', 'Customer_List', 'Order_Items', 'Products', 'Order_Reviews']) AS d(dataset)
LEFT JOIN per_key USING (dataset)
GROUP BY dataset
