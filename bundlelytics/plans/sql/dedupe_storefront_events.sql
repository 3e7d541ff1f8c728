SELECT DISTINCT ON (event_id) event_id, client_id, visitor_id, event_type, page_type, product_ids, bundle_ids, event_time, received_at
FROM storefront_events ORDER BY event_id, received_at
