SELECT (dense_rank() OVER (ORDER BY quantity_sold DESC, total_revenue DESC NULLS LAST))::INTEGER AS rank, *
FROM sales
