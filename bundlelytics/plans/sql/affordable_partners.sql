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
), ranked AS (
  SELECT anchor_key, url AS partner_url, name AS partner_name, MAX(purchase_count) AS best_count,
         ROW_NUMBER() OVER (PARTITION BY anchor_key
                            ORDER BY MAX(purchase_count) DESC NULLS LAST, url, name) AS rank
  FROM aff GROUP BY anchor_key, url, name
), top5 AS (
  SELECT anchor_key, CAST(rank AS INTEGER) AS rank, partner_url, partner_name, best_count
  FROM ranked WHERE rank <= 5
)
SELECT anchor_key, partner_key, MAX(purchase_count) AS best_count FROM aff GROUP BY anchor_key, partner_key
