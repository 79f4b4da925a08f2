SELECT product_id,
       sign(sum(price)) * ((floor(abs(sum(price)) * 1000)::HUGEINT + 5 * count(price))
           // (10 * count(price))) / 100 AS avg_price,
       sign(sum(freight_value)) * ((floor(abs(sum(freight_value)) * 1000)::HUGEINT + 5 * count(freight_value))
           // (10 * count(freight_value))) / 100 AS avg_freight
FROM items
WHERE product_id IS NOT NULL
GROUP BY product_id
