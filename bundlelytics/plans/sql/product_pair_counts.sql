WITH b AS (
  SELECT DISTINCT o.client_id, l.order_key, l.product_id
  FROM shop_order_lines l JOIN shop_orders o ON o.order_key = l.order_key
)
SELECT x.client_id, x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON y.order_key = x.order_key AND x.product_id < y.product_id
GROUP BY x.client_id, x.product_id, y.product_id
HAVING COUNT(*) >= 2
