SELECT order_id, order_item_id, product_id, freight_value = 0 AS free_shipping,
       freight_value::DOUBLE / nullif(revenue, 0) AS freight_share
FROM items
