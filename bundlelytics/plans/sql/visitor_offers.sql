WITH lim AS (
  SELECT COALESCE(upsell_limit_pct, 0) AS l FROM bundle_configs WHERE config_id = 11
), excl AS (
  SELECT DISTINCT product_key FROM bundle_exclusions WHERE config_id = 11 AND product_key IS NOT NULL
), usable AS (
  SELECT product_key, feed_id, product_id, sku, name, url,
         CASE WHEN special_price > 0 THEN special_price ELSE COALESCE(price, 0) END AS eff
  FROM products
  WHERE status = 1 AND client_status = 1 AND price > 0
    AND product_key NOT IN (SELECT product_key FROM excl)
), act AS (
  SELECT DISTINCT i.bundle_id, i.product_key, b.product_count, b.purchase_count
  FROM bundle_items i JOIN bundles b ON b.bundle_id = i.bundle_id
  WHERE b.config_id = 11 AND b.status = 1
), anchors AS (
  SELECT u.product_key, u.eff FROM usable u
  WHERE u.feed_id = 101 AND u.product_key IN (SELECT product_key FROM act WHERE product_count < 4)
), pairs AS (
  SELECT DISTINCT a.product_key AS anchor_key, a.eff AS anchor_eff, m.product_key AS partner_key,
         m.bundle_id, m.purchase_count
  FROM anchors a
  JOIN act h ON h.product_key = a.product_key
  JOIN act m ON m.bundle_id = h.bundle_id AND m.product_key <> a.product_key
), aff AS (
  SELECT p.anchor_key, p.partner_key, p.purchase_count, q.url, q.name
  FROM pairs p JOIN usable q ON q.product_key = p.partner_key CROSS JOIN lim
  WHERE q.eff * 100 <= p.anchor_eff * (100 + lim.l)
), named AS (
  SELECT DISTINCT a.product_id AS viewed, p.product_id, purchase_count
  FROM aff JOIN products a ON a.product_key = anchor_key JOIN products p ON p.product_key = partner_key
), seen AS (
  SELECT DISTINCT lower(visitor_id) AS visitor_id, product_ids AS product_id FROM storefront_events
  WHERE client_id = 1 AND event_type = 'product_view' AND visitor_id <> ''
    AND event_time >= TIMESTAMP '2026-07-01' - INTERVAL 30 DAYS AND event_time < TIMESTAMP '2026-07-01'
), known AS (
  SELECT * FROM seen
  UNION SELECT lower(visitor_id), product_id FROM shop_orders JOIN shop_order_lines USING (order_key) WHERE client_id = 1 AND visitor_id <> ''
), offers AS (
  SELECT visitor_id, n.product_id, count(DISTINCT viewed) AS support, max(purchase_count) AS best_count
  FROM seen s JOIN named n ON n.viewed = s.product_id
  WHERE (visitor_id, n.product_id) NOT IN (SELECT (visitor_id, product_id) FROM known)
  GROUP BY ALL
)
SELECT visitor_id, row_number() OVER (PARTITION BY visitor_id ORDER BY support DESC, best_count DESC NULLS LAST, product_id)::INTEGER AS rank,
       product_id, support, best_count
FROM offers QUALIFY rank <= 5
