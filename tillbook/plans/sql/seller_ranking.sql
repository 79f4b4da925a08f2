SELECT (dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST, total_orders DESC))::INTEGER AS rank, *
FROM each_seller
ORDER BY rank, seller_id NULLS FIRST
