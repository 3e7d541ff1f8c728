SELECT product_ids AS product_id, COUNT(*) AS views
FROM storefront_events
WHERE client_id = 1 AND event_type = 'product_view'
GROUP BY product_ids
