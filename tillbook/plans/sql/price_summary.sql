SELECT count(*) AS total_items, count(price) AS priced_items, avg(price)::DOUBLE AS avg_price FROM items
