SELECT seller_id, product_id, price::DOUBLE AS price FROM items
