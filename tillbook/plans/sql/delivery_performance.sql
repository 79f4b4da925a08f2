SELECT order_id, order_item_id, seller_id, shipping_limit_date, handed_over_at,
       (handed_over_at::DATE - shipping_limit_date::DATE)::INTEGER AS delay_days,
       CASE sign(delay_days) WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' WHEN -1 THEN 'early'
            ELSE 'unknown' END AS outcome
FROM item_facts
