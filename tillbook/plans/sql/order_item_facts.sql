SELECT order_id, order_item_id, product_id, seller_id, revenue::DOUBLE AS revenue, purchased_at,
       year, month, subscriber_id, customer_country, product_category_name
FROM item_facts
