SELECT product_id, coalesce(category, 'Unknown') AS product_category_name,
       (SELECT count(*) FROM items i WHERE i.product_id = p.product_id) AS total_items_sold,
       (SELECT max(purchased_at)::DATE FROM item_facts f WHERE f.product_id = p.product_id) AS last_sold_on
FROM each_product p ANTI JOIN (FROM item_facts WHERE year = 2024) USING (product_id)
