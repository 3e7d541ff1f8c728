WITH ids AS (
  SELECT lower(visitor_id) AS v FROM storefront_events
  UNION SELECT lower(visitor_id) FROM shop_orders
)
SELECT v AS visitor_id, CASE WHEN v IS NULL THEN NULL WHEN right(lower(v), 1) IN ('7', '8', '9', 'f') THEN 'control' ELSE 'treatment' END AS arm FROM ids WHERE v IS NOT NULL
