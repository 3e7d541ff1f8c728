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
)
SELECT * FROM recon
