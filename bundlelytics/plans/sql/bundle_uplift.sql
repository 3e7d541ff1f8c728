WITH cb AS (SELECT bundle_id FROM bundles WHERE config_id = 11
), members AS (
  SELECT DISTINCT i.bundle_id, p.product_id FROM bundle_items i
  JOIN products p ON p.product_key = i.product_key
  WHERE p.feed_id = 101 AND i.bundle_id IN (SELECT bundle_id FROM cb)
), req AS (
  SELECT CASE WHEN right(lower(visitor_id), 1) IN ('7', '8', '9', 'f') THEN 'control' ELSE 'treatment' END AS arm,
         lower(visitor_id) AS visitor_id, product_ids, bundle_ids, event_time
  FROM storefront_events
  WHERE event_type = 'bundle_request' AND page_type = 'catalog_product_view' AND client_id = 1
    AND visitor_id IS NOT NULL AND visitor_id <> ''
    AND event_time >= TIMESTAMP '2026-02-22' AND event_time < TIMESTAMP '2026-04-01'
), shown AS (
  SELECT arm, visitor_id, event_time, TRY_CAST(trim(b) AS BIGINT) AS bundle_id
  FROM (SELECT arm, visitor_id, event_time, UNNEST(string_split(bundle_ids, ',')) AS b FROM req
        WHERE arm = 'treatment' AND bundle_ids <> '')
), exposed AS (
  SELECT arm, visitor_id, bundle_id, MIN(event_time) AS first_exposed FROM (
    SELECT arm, visitor_id, bundle_id, event_time FROM shown WHERE bundle_id IN (SELECT bundle_id FROM cb)
    UNION ALL
    SELECT r.arm, r.visitor_id, m.bundle_id, r.event_time FROM req r JOIN members m ON m.product_id = r.product_ids
    WHERE r.arm = 'control' AND r.bundle_ids = '')
  GROUP BY ALL
), bought AS (
  SELECT lower(o.visitor_id) AS visitor_id, m.bundle_id, MAX(o.ordered_at) AS last_bought
  FROM shop_orders o JOIN shop_order_lines l ON l.order_key = o.order_key
  JOIN members m ON m.product_id = l.product_id
  WHERE o.client_id = 1 AND lower(o.status) IN ('complete', 'processing')
    AND o.ordered_at >= TIMESTAMP '2026-03-01' AND o.ordered_at < TIMESTAMP '2026-04-01'
    AND o.visitor_id IS NOT NULL AND o.visitor_id <> ''
  GROUP BY ALL
), per AS (
  SELECT e.bundle_id,
         COUNT(*) FILTER (WHERE e.arm = 'treatment') AS treatment_visitors,
         COUNT(*) FILTER (WHERE e.arm = 'treatment' AND b.last_bought >= e.first_exposed) AS treatment_buyers,
         COUNT(*) FILTER (WHERE e.arm = 'control') AS control_visitors,
         COUNT(*) FILTER (WHERE e.arm = 'control' AND b.last_bought >= e.first_exposed) AS control_buyers
  FROM exposed e LEFT JOIN bought b ON b.visitor_id = e.visitor_id AND b.bundle_id = e.bundle_id
  GROUP BY e.bundle_id
)
SELECT bundle_id, treatment_visitors, treatment_buyers, control_visitors, control_buyers,
       CASE WHEN treatment_visitors > 0 THEN treatment_buyers / treatment_visitors END AS treatment_rate,
       CASE WHEN control_visitors > 0 THEN control_buyers / control_visitors END AS control_rate,
       CASE WHEN treatment_visitors > 0 AND control_visitors > 0
            THEN treatment_buyers / treatment_visitors - control_buyers / control_visitors END AS uplift
FROM per
