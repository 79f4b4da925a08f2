SELECT customer_trx_id, subscriber_id, subscribe_date, first_order_date FROM customer_rows
