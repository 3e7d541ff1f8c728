WITH targets AS (
  SELECT DISTINCT event_id FROM storefront_events
  WHERE event_type = 'bundle_request' AND client_id = 1 AND visitor_id = ''
  ORDER BY event_id DESC LIMIT 1000
)
SELECT event_id, client_id, visitor_id, event_type FROM storefront_events
WHERE event_id NOT IN (SELECT event_id FROM targets)
