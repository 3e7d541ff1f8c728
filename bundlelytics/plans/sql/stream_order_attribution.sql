WITH matches AS (
  SELECT line_id, order_key, o.client_id, lower(o.visitor_id) AS visitor_id, event_time AS requested_at,
         coalesce(bundle_ids, '') <> '' AS shown
  FROM shop_orders o JOIN shop_order_lines l USING (order_key)
  JOIN storefront_events e ON e.client_id = o.client_id AND lower(e.visitor_id) = lower(o.visitor_id) AND e.product_ids = l.product_id
    AND event_time BETWEEN ordered_at - INTERVAL 7 DAYS AND ordered_at
  WHERE event_type = 'bundle_request' AND page_type = 'catalog_product_view' AND e.visitor_id <> ''
)
SELECT DISTINCT ON (line_id) * FROM matches ORDER BY line_id, requested_at DESC, shown DESC
