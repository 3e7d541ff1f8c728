WITH feed AS (SELECT client_id, MIN(feed_id) AS f FROM products GROUP BY client_id
), cat AS (
  SELECT p.client_id, p.product_id, p.product_key FROM products p
  JOIN feed ON feed.client_id = p.client_id AND p.feed_id = feed.f
), b AS (
  SELECT DISTINCT o.client_id, o.order_key, c.product_key
  FROM shop_order_lines l JOIN shop_orders o ON o.order_key = l.order_key
  JOIN cat c ON c.client_id = o.client_id AND c.product_id = l.product_id
), s2 AS (
  SELECT x.client_id, [x.product_key, y.product_key] AS items, COUNT(*) AS n
  FROM b x JOIN b y ON y.order_key = x.order_key AND y.product_key > x.product_key
  GROUP BY ALL HAVING COUNT(*) >= 3
), s3 AS (
  SELECT x.client_id, [x.product_key, y.product_key, z.product_key] AS items, COUNT(*) AS n
  FROM b x JOIN b y ON y.order_key = x.order_key AND y.product_key > x.product_key
  JOIN b z ON z.order_key = x.order_key AND z.product_key > y.product_key
  GROUP BY ALL HAVING COUNT(*) >= 3
), s4 AS (
  SELECT x.client_id, [x.product_key, y.product_key, z.product_key, w.product_key] AS items, COUNT(*) AS n
  FROM b x JOIN b y ON y.order_key = x.order_key AND y.product_key > x.product_key
  JOIN b z ON z.order_key = x.order_key AND z.product_key > y.product_key
  JOIN b w ON w.order_key = x.order_key AND w.product_key > z.product_key
  GROUP BY ALL HAVING COUNT(*) >= 3
), s AS (SELECT * FROM s2 UNION ALL SELECT * FROM s3 UNION ALL SELECT * FROM s4)
SELECT client_id, array_to_string(items, ',') AS itemset, CAST(len(items) AS BIGINT) AS item_count,
       n AS purchase_count
FROM s
