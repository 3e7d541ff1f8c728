WITH owner AS (
  SELECT b.bundle_id, b.config_id, b.last_action_at, c.client_id
  FROM bundles b JOIN bundle_configs c ON c.config_id = b.config_id WHERE b.status = 1
), bought AS (
  SELECT w.bundle_id, MAX(o.ordered_at) AS last_bought_at
  FROM (SELECT DISTINCT client_order_id, bundle_id FROM bundle_orders) t
  JOIN owner w ON w.bundle_id = t.bundle_id
  JOIN shop_orders o ON o.client_id = w.client_id AND o.client_order_id = t.client_order_id
  WHERE o.ordered_at < TIMESTAMP '2026-07-01'
  GROUP BY w.bundle_id
)
SELECT w.bundle_id, w.config_id, w.last_action_at, b.last_bought_at
FROM owner w LEFT JOIN bought b ON b.bundle_id = w.bundle_id
WHERE (b.last_bought_at IS NULL OR b.last_bought_at < TIMESTAMP '2026-07-01' - INTERVAL 90 DAY)
  AND (w.last_action_at IS NULL OR w.last_action_at < TIMESTAMP '2026-07-01' - INTERVAL 90 DAY)
