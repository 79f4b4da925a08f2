SELECT order_id, order_item_id, product_id, revenue::DOUBLE AS revenue FROM items
