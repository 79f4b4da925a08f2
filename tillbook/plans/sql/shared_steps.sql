-- Steps that the other statements build on, as a list of common table expressions.
items AS (
    SELECT *, price + freight_value AS revenue FROM item_rows
),
numbered_items AS (
    SELECT *, row_number() OVER () AS row_no FROM items
),
scored_reviews AS (
    SELECT * FROM review_rows WHERE review_score BETWEEN 1 AND 5
),
each_order AS (
    SELECT order_id,
           min(order_purchase_timestamp) AS purchased_at,
           min(order_approved_at) AS approved_at,
           min(order_delivered_carrier_date) AS handed_over_at,
           min(order_delivered_customer_date) AS delivered_at,
           min(order_estimated_delivery_date) AS promised_at,
           min(subscriber_id) AS subscriber_id,
           coalesce(min(customer_country), 'Unknown') AS customer_country,
           min(age) AS age,
           min(gender) AS gender
    FROM order_rows LEFT JOIN customer_rows USING (customer_trx_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
valued_orders AS (
    SELECT *, (SELECT coalesce(sum(revenue), 0) FROM items i WHERE i.order_id = o.order_id) AS revenue
    FROM each_order o
),
each_product AS (
    SELECT product_id, min(product_category_name) AS category, max(product_weight_gr) / 1000 AS kg
    FROM product_rows
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
item_facts AS (
    SELECT items.*, purchased_at, handed_over_at, subscriber_id, kg,
           year(purchased_at)::INTEGER AS year,
           month(purchased_at)::INTEGER AS month,
           coalesce(customer_country, 'Unknown') AS customer_country,
           coalesce(category, 'Unknown') AS product_category_name
    FROM items LEFT JOIN each_order USING (order_id) LEFT JOIN each_product USING (product_id)
),
each_buyer AS (
    SELECT subscriber_id, count(*) AS total_orders, sum(revenue) AS revenue,
           min(purchased_at)::DATE AS first_day, max(purchased_at)::DATE AS last_day
    FROM valued_orders
    WHERE subscriber_id IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY subscriber_id
),
sales AS (
    SELECT product_id, count(*) AS quantity_sold, round(sum(revenue), 2)::DOUBLE AS total_revenue
    FROM items
    GROUP BY product_id
),
rated_sales AS (
    SELECT *
    FROM sales LEFT JOIN (
        SELECT product_id,
               (20000 * sum(review_score) + count(review_score)) // (2 * count(review_score)) / 10000
                   AS avg_review_score,
               count(review_score) AS review_count
        FROM items LEFT JOIN scored_reviews USING (order_id)
        GROUP BY product_id
    ) USING (product_id)
),
scorecard AS (
    SELECT product_id, coalesce(product_category_name, 'Unknown') AS product_category_name,
           quantity_sold, total_revenue, avg_review_score, review_count
    FROM rated_sales LEFT JOIN product_rows USING (product_id)
),
each_seller AS (
    SELECT seller_id,
           round(sum(revenue), 2)::DOUBLE AS total_revenue,
           count(DISTINCT order_id) AS total_orders,
           count(*) AS total_items_sold,
           sign(sum(revenue)) * ((floor(abs(sum(revenue)) * 1000)::HUGEINT + 5 * count(revenue))
               // (10 * count(revenue))) / 100 AS avg_revenue_per_item
    FROM items
    GROUP BY seller_id
),
basket_members AS (
    SELECT DISTINCT order_id, product_id FROM items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
product_links AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM basket_members a JOIN basket_members b USING (order_id)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
),
winning_updates AS (
    SELECT * FROM update_rows
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
header_cells AS (
    SELECT *, regexp_replace(replace(raw_name, chr(65279), ''), '^\s+|\s+$', '', 'g') AS column_name
    FROM (
        SELECT dataset, file_name,
               generate_subscripts(string_split(line_text, ';'), 1)::INTEGER AS position,
               unnest(string_split(line_text, ';')) AS raw_name
        FROM export_lines
        WHERE line_no = 1
    )
)
