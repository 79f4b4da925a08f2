SELECT order_id, order_item_id, product_id,
       coalesce(p.product_category_name, 'Unknown') AS product_category_name,
       count(p.product_id) AS product_rows
FROM numbered_items LEFT JOIN product_rows p USING (product_id)
GROUP BY row_no, order_id, order_item_id, product_id, p.product_category_name
