WITH scopes AS (
  SELECT config_id, client_id, 101 AS feed_id, allow_configurable FROM bundle_configs
  WHERE config_id = 11 AND client_id = 1),
views AS (
  SELECT client_id, product_ids AS product_id, COUNT(*) AS views
  FROM storefront_events WHERE event_type = 'product_view' GROUP BY client_id, product_ids
), cand AS (
  SELECT s.config_id, s.feed_id, p.name, p.url, v.views
  FROM scopes s
  JOIN products p ON p.client_id = s.client_id AND p.feed_id = s.feed_id
  JOIN views v ON v.client_id = p.client_id AND v.product_id = p.product_id
  WHERE p.created_at >= TIMESTAMP '2026-01-01' AND p.status = 1 AND p.client_status = 1
    AND ((s.allow_configurable = 0 AND lower(p.product_type) = 'simple')
         OR (s.allow_configurable = 1 AND lower(p.product_type) IN ('simple', 'configurable')))
    AND NOT EXISTS (SELECT 1 FROM bundle_items i JOIN bundles b ON b.bundle_id = i.bundle_id
                    WHERE b.config_id = s.config_id AND i.product_key = p.product_key)
    AND p.product_key NOT IN (SELECT product_key FROM bundle_exclusions WHERE product_key IS NOT NULL)
    AND EXISTS (SELECT 1 FROM (SELECT UNNEST(p.category_ids) AS cat) u
                WHERE u.cat IS NOT NULL
                  AND NOT EXISTS (SELECT 1 FROM bundle_exclusions e
                                  WHERE e.config_id = s.config_id AND e.category_id = u.cat))
), d AS (SELECT DISTINCT config_id, feed_id, name, url, views FROM cand
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY config_id, feed_id ORDER BY views DESC, url, name) AS rank
  FROM d
)
SELECT name, url, views, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 100
