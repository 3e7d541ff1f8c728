SELECT client_id, product_ids AS product_id, COUNT(DISTINCT event_id) AS views
FROM storefront_events WHERE event_type = 'product_view'
GROUP BY client_id, product_ids
