WITH scopes AS (
  SELECT c.config_id, f.feed_id, COALESCE(c.upsell_limit_pct, 0) AS l
  FROM bundle_configs c JOIN (SELECT DISTINCT client_id, feed_id FROM products) f
    ON f.client_id = c.client_id
), excl AS (
  SELECT DISTINCT config_id, product_key FROM bundle_exclusions WHERE product_key IS NOT NULL
), sell AS (
  SELECT product_key, feed_id, url, name,
         CASE WHEN special_price > 0 THEN special_price ELSE COALESCE(price, 0) END AS eff
  FROM products WHERE status = 1 AND client_status = 1 AND price > 0
), act AS (
  SELECT DISTINCT b.config_id, i.bundle_id, i.product_key, b.product_count, b.purchase_count
  FROM bundle_items i JOIN bundles b ON b.bundle_id = i.bundle_id WHERE b.status = 1
), anchors AS (
  SELECT s.config_id, s.feed_id, s.l, u.product_key, u.eff
  FROM scopes s JOIN sell u ON u.feed_id = s.feed_id
  WHERE EXISTS (SELECT 1 FROM act a WHERE a.config_id = s.config_id
                AND a.product_key = u.product_key AND a.product_count < 4)
    AND NOT EXISTS (SELECT 1 FROM excl e WHERE e.config_id = s.config_id
                    AND e.product_key = u.product_key)
), pairs AS (
  SELECT DISTINCT a.config_id, a.feed_id, a.l, a.product_key AS anchor_key, a.eff AS anchor_eff,
         m.product_key AS partner_key, m.bundle_id, m.purchase_count
  FROM anchors a
  JOIN act h ON h.config_id = a.config_id AND h.product_key = a.product_key
  JOIN act m ON m.bundle_id = h.bundle_id AND m.product_key <> a.product_key
), aff AS (
  SELECT p.config_id, p.feed_id, p.anchor_key, p.purchase_count, q.url, q.name
  FROM pairs p JOIN sell q ON q.product_key = p.partner_key
  WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.config_id = p.config_id
                    AND e.product_key = p.partner_key)
    AND q.eff * 100 <= p.anchor_eff * (100 + p.l)
), ranked AS (
  SELECT config_id, feed_id, anchor_key, url AS partner_url, name AS partner_name,
         MAX(purchase_count) AS best_count,
         ROW_NUMBER() OVER (PARTITION BY config_id, feed_id, anchor_key
                            ORDER BY MAX(purchase_count) DESC NULLS LAST, url, name) AS rank
  FROM aff GROUP BY config_id, feed_id, anchor_key, url, name
)
SELECT config_id, feed_id, anchor_key, CAST(rank AS INTEGER) AS rank, partner_url, partner_name,
       best_count
FROM ranked WHERE rank <= 5
