WITH earners AS (
    SELECT product_category_name, seller_id, sum(revenue) AS earned,
           earned::DOUBLE / (sum(earned) OVER (PARTITION BY product_category_name))::DOUBLE AS share
    FROM item_facts
    WHERE seller_id IS NOT NULL
    GROUP BY product_category_name, seller_id
    HAVING earned > 0
)
SELECT product_category_name, count(*) AS total_sellers, sum(earned)::DOUBLE AS total_revenue,
       first(seller_id ORDER BY earned DESC, seller_id) AS top_seller_id,
       max(share) AS top_seller_share,
       sum(share * share) AS herfindahl_index
FROM earners
GROUP BY product_category_name
