WITH scopes AS (
  SELECT c.config_id, f.feed_id, COALESCE(c.upsell_limit_pct, 0) AS l
  FROM bundle_configs c JOIN (SELECT DISTINCT client_id, feed_id FROM products) f
    ON f.client_id = c.client_id
), excl AS (
  SELECT DISTINCT config_id, product_key FROM bundle_exclusions WHERE product_key IS NOT NULL
), sell AS (
  SELECT product_key, feed_id,
         CASE WHEN special_price > 0 THEN special_price ELSE COALESCE(price, 0) END AS eff
  FROM products WHERE status = 1 AND client_status = 1 AND price > 0
), act AS (
  SELECT DISTINCT b.config_id, i.bundle_id, i.product_key, b.product_count
  FROM bundle_items i JOIN bundles b ON b.bundle_id = i.bundle_id WHERE b.status = 1
), anchors AS (
  SELECT s.config_id, s.feed_id, s.l, u.product_key, u.eff
  FROM scopes s JOIN sell u ON u.feed_id = s.feed_id
  WHERE EXISTS (SELECT 1 FROM act a WHERE a.config_id = s.config_id
                AND a.product_key = u.product_key AND a.product_count < 4)
    AND NOT EXISTS (SELECT 1 FROM excl e WHERE e.config_id = s.config_id AND e.product_key = u.product_key)
), partners AS (
  SELECT a.config_id, a.feed_id, a.product_key AS anchor_key, COUNT(DISTINCT m.product_key) AS n
  FROM anchors a
  JOIN act h ON h.config_id = a.config_id AND h.product_key = a.product_key
  JOIN act m ON m.bundle_id = h.bundle_id AND m.product_key <> a.product_key
  JOIN sell q ON q.product_key = m.product_key
  WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.config_id = a.config_id AND e.product_key = m.product_key)
    AND q.eff * 100 <= a.eff * (100 + a.l)
  GROUP BY a.config_id, a.feed_id, a.product_key
)
SELECT s.config_id, s.feed_id,
       (SELECT COUNT(*) FROM sell WHERE sell.feed_id = s.feed_id) AS sellable,
       (SELECT COUNT(*) FROM anchors a WHERE a.config_id = s.config_id AND a.feed_id = s.feed_id) AS anchors,
       (SELECT COUNT(*) FROM partners p WHERE p.config_id = s.config_id AND p.feed_id = s.feed_id) AS covered_anchors,
       (SELECT AVG(n) FROM partners p WHERE p.config_id = s.config_id AND p.feed_id = s.feed_id) AS avg_partners
FROM scopes s
