SELECT 'Units Sold' AS metric, count(*)::DOUBLE AS value FROM items
UNION ALL SELECT 'Total Revenue', coalesce(sum(revenue), 0)::DOUBLE FROM items
UNION ALL SELECT 'Total Freight', coalesce(sum(freight_value), 0)::DOUBLE FROM items
UNION ALL SELECT 'Revenue Per Unit', avg(revenue)::DOUBLE FROM items
