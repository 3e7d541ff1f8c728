WITH baskets AS (
  SELECT DISTINCT client_id, order_key, product_id, ordered_at >= TIMESTAMP '2026-04-01' AS later FROM shop_orders JOIN shop_order_lines USING (order_key)
), partners AS (
  SELECT client_id, a.product_id, b.product_id AS partner
  FROM baskets a JOIN baskets b USING (client_id, order_key) WHERE NOT a.later AND a.product_id <> b.product_id
  GROUP BY client_id, a.product_id, b.product_id
  QUALIFY row_number() OVER (PARTITION BY client_id, a.product_id ORDER BY count(*) DESC, b.product_id) <= 5
), sellers AS (
  SELECT client_id, product_id, row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, product_id) AS place
  FROM baskets WHERE NOT later GROUP BY client_id, product_id
), trials AS (
  SELECT t.*, coalesce(place, 1000000) AS place, EXISTS (FROM partners p WHERE p.client_id = t.client_id AND p.product_id = t.product_id) AS covered
  FROM baskets t LEFT JOIN sellers USING (client_id, product_id)
  WHERE later AND order_key IN (SELECT order_key FROM baskets GROUP BY order_key HAVING count(*) > 1)
), tested AS (
  SELECT t.client_id, t.order_key, t.product_id, any_value(t.covered) AS covered, bool_or(p.partner IS NOT NULL) AS hit,
         bool_or(o.place - (CASE WHEN o.place > t.place THEN 1 ELSE 0 END) <= 5) AS seller_hit
  FROM trials t JOIN trials o ON o.order_key = t.order_key AND o.product_id <> t.product_id
  LEFT JOIN partners p ON p.client_id = t.client_id AND p.product_id = t.product_id AND p.partner = o.product_id
  GROUP BY ALL
)
SELECT client_id, count(*) AS trials, count_if(covered) AS covered, count_if(hit) AS hits, count_if(seller_hit) AS bestseller_hits,
       count_if(hit) / count(*) AS hit_rate, count_if(seller_hit) / count(*) AS bestseller_rate
FROM tested GROUP BY client_id
