SELECT client_id, CAST(event_time AS DATE) AS day, COUNT(DISTINCT event_id) AS requests,
       COUNT(DISTINCT CASE WHEN visitor_id IS NOT NULL AND visitor_id <> '' THEN lower(visitor_id) END) AS visitors
FROM storefront_events WHERE event_type = 'bundle_request'
GROUP BY client_id, CAST(event_time AS DATE)
