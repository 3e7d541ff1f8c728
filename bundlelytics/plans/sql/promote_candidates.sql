WITH mine AS (SELECT * FROM candidates WHERE config_id = 11), 
tok AS (
  SELECT candidate_id, UNNEST(string_split(COALESCE(itemset, ''), ',')) AS t,
         generate_subscripts(string_split(COALESCE(itemset, ''), ','), 1) AS idx
  FROM mine
), parsed AS (
  SELECT candidate_id, idx, TRY_CAST(trim(t) AS BIGINT) AS product_key FROM tok
), items AS (
  SELECT candidate_id, product_key,
         CAST(ROW_NUMBER() OVER (PARTITION BY candidate_id ORDER BY idx) AS INTEGER) AS position
  FROM parsed WHERE product_key IS NOT NULL
), 
mem AS (SELECT DISTINCT bundle_id, product_key FROM bundle_items
), best AS (
  SELECT m.product_key, MAX(b.purchase_count) AS best
  FROM mem m JOIN bundles b ON b.bundle_id = m.bundle_id
  WHERE b.bundle_type <> 13 AND b.purchase_count IS NOT NULL
    AND EXISTS (SELECT 1 FROM mem o WHERE o.bundle_id = m.bundle_id AND o.product_key <> m.product_key
                AND o.product_key IN (SELECT product_key FROM products))
  GROUP BY m.product_key
), scores AS (
  SELECT it.candidate_id, it.product_key AS anchor_key, best.best + 5 AS score
  FROM items it LEFT JOIN best ON best.product_key = it.product_key
  WHERE it.position = 1
), plan AS (
  SELECT c.candidate_id, c.item_count, c.existing_bundle_id, s.score,
         COALESCE(c.existing_bundle_id > 0 AND s.score > 0
                  AND c.existing_bundle_id IN (SELECT bundle_id FROM bundles), FALSE) AS refreshes
  FROM mine c LEFT JOIN scores s ON s.candidate_id = c.candidate_id
), refreshed AS (
  SELECT existing_bundle_id AS bundle_id, MAX(score) AS purchase_count, 1 AS bundle_type, 1 AS status,
         TIMESTAMP '2026-07-01 00:00:00' AS last_action_at
  FROM plan WHERE refreshes GROUP BY existing_bundle_id
), created AS (
  SELECT p.candidate_id,
         (SELECT GREATEST((SELECT MAX(bundle_id) FROM bundles), (SELECT MAX(bundle_id) FROM bundle_items)))
           + ROW_NUMBER() OVER (ORDER BY p.candidate_id) AS bundle_id,
         p.item_count AS product_count, p.score AS purchase_count, 1 AS status,
         (SELECT list(it.product_key ORDER BY it.position) FROM items it
          WHERE it.candidate_id = p.candidate_id) AS members
  FROM plan p
  WHERE NOT p.refreshes AND p.candidate_id IN (SELECT candidate_id FROM items)
)
SELECT r.bundle_id, 'refreshed' AS origin, CAST(NULL AS BIGINT) AS candidate_id, r.purchase_count,
       b.product_count, CAST(NULL AS BIGINT[]) AS members
FROM refreshed r JOIN bundles b ON b.bundle_id = r.bundle_id
UNION ALL
SELECT CAST(bundle_id AS BIGINT), 'created', candidate_id, purchase_count, product_count, members
FROM created
