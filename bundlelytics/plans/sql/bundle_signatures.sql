WITH sigs AS (
  SELECT i.bundle_id, string_agg(CAST(i.product_key AS VARCHAR), ',' ORDER BY i.product_key) AS signature
  FROM bundle_items i JOIN bundles b ON b.bundle_id = i.bundle_id
  WHERE b.config_id = 11
  GROUP BY i.bundle_id
), best_sig AS (SELECT signature, MIN(bundle_id) AS bid FROM sigs GROUP BY signature)
SELECT bundle_id, signature FROM sigs
