WITH sigs AS (
  SELECT i.bundle_id, string_agg(CAST(i.product_key AS VARCHAR), ',' ORDER BY i.product_key) AS signature
  FROM bundle_items i JOIN bundles b ON b.bundle_id = i.bundle_id
  WHERE b.config_id = 11
  GROUP BY i.bundle_id
), best_sig AS (SELECT signature, MIN(bundle_id) AS bid FROM sigs GROUP BY signature)
, pruned AS (
  SELECT * FROM candidates
  WHERE NOT COALESCE(purchase_count < 2 OR (config_id = 17 AND item_count > 2), FALSE)
), recon AS (
  SELECT c.candidate_id, c.config_id, c.itemset, c.purchase_count, c.item_count,
         CASE WHEN c.config_id = 11 THEN COALESCE(s.bid, c.existing_bundle_id)
              ELSE c.existing_bundle_id END AS existing_bundle_id
  FROM pruned c LEFT JOIN best_sig s ON s.signature = c.itemset AND c.config_id = 11
), mine AS (SELECT * FROM recon WHERE config_id = 11), 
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
, next_bundles AS (
  SELECT b.bundle_id, b.config_id,
         CASE WHEN r.bundle_id IS NOT NULL THEN 1 ELSE b.bundle_type END AS bundle_type,
         b.product_count,
         CASE WHEN r.bundle_id IS NOT NULL THEN r.purchase_count ELSE b.purchase_count END AS purchase_count,
         CASE WHEN r.bundle_id IS NOT NULL THEN 1 ELSE b.status END AS status,
         CASE WHEN r.bundle_id IS NOT NULL THEN r.last_action_at ELSE b.last_action_at END AS last_action_at
  FROM bundles b LEFT JOIN refreshed r ON r.bundle_id = b.bundle_id
  UNION ALL
  SELECT bundle_id, 11, 1, product_count, purchase_count, status, TIMESTAMP '2026-07-01 00:00:00'
  FROM created
), next_items AS (
  SELECT bundle_id, product_key FROM bundle_items
  UNION ALL
  SELECT bundle_id, UNNEST(members) FROM created
)
SELECT CAST(n.bundle_id AS BIGINT) AS bundle_id, CAST(n.bundle_type AS INTEGER) AS bundle_type,
       n.product_count, n.purchase_count, CAST(n.status AS INTEGER) AS status, n.last_action_at,
       COALESCE((SELECT list(DISTINCT i.product_key ORDER BY i.product_key) FROM next_items i
                 WHERE i.bundle_id = n.bundle_id), CAST([] AS BIGINT[])) AS members
FROM next_bundles n WHERE n.config_id = 11
