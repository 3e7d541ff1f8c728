WITH existing AS (
  SELECT client_id, client_order_id, amount, ordered_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id, client_order_id ORDER BY order_key) AS rn
    FROM shop_orders) WHERE rn = 1
), staged AS (
  SELECT client_id, client_order_id, amount, ordered_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id, client_order_id ORDER BY staging_id) AS rn
    FROM order_staging WHERE client_order_id IS NOT NULL) WHERE rn = 1
)
SELECT client_id, client_order_id, 'existing' AS source, amount, ordered_at FROM existing
UNION ALL
SELECT s.client_id, s.client_order_id, 'staged', s.amount, s.ordered_at FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.client_id = s.client_id
                  AND e.client_order_id = s.client_order_id)
