SELECT seller_id, total_revenue, total_orders, total_items_sold, avg_revenue_per_item FROM each_seller
