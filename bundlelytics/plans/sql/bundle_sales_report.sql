SELECT b.bundle_id, b.config_id, b.status,
  (SELECT COUNT(DISTINCT t.client_order_id) FROM bundle_orders t
   WHERE t.bundle_id = b.bundle_id AND t.client_order_id IN (
     SELECT o.client_order_id FROM shop_orders o JOIN bundle_configs c ON c.client_id = o.client_id
     WHERE c.config_id = b.config_id)) AS tracked_orders,
  (SELECT COUNT(*) FROM bundle_orders t WHERE t.bundle_id = b.bundle_id) AS tracked_rows,
  CAST(COALESCE((SELECT SUM(COALESCE(t.discount, 0)) FROM bundle_orders t WHERE t.bundle_id = b.bundle_id), 0) AS DECIMAL(18,4)) AS discount_total,
  (SELECT COUNT(DISTINCT i.product_key) FROM bundle_items i WHERE i.bundle_id = b.bundle_id) AS members
FROM bundles b
