SELECT staging_id, client_id, client_order_id FROM order_staging WHERE client_id IS DISTINCT FROM 1
