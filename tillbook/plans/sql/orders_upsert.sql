SELECT * EXCLUDE (update_id, changed_at, received_at), update_id FROM winning_updates
UNION ALL
SELECT *, NULL FROM order_rows ANTI JOIN winning_updates USING (order_id)
