WITH sig AS (
  SELECT DISTINCT b.config_id, string_agg(CAST(i.product_key AS VARCHAR), ',' ORDER BY i.product_key) AS itemset
  FROM bundle_items i JOIN bundles b ON b.bundle_id = i.bundle_id
  GROUP BY b.config_id, i.bundle_id
), parsed AS (
  SELECT candidate_id, COUNT(TRY_CAST(trim(t) AS BIGINT)) AS n_items FROM (
    SELECT candidate_id, UNNEST(string_split(COALESCE(itemset, ''), ',')) AS t FROM candidates)
  GROUP BY candidate_id
)
SELECT c.config_id, COUNT(*) AS candidates,
       COUNT(*) FILTER (WHERE COALESCE(c.purchase_count < 2 OR (c.config_id = 17 AND c.item_count > 2), FALSE)) AS prunable,
       COUNT(*) FILTER (WHERE COALESCE(p.n_items, 0) = 0) AS unparsable,
       COUNT(*) FILTER (WHERE c.existing_bundle_id > 0) AS with_existing,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM sig s WHERE s.config_id = c.config_id AND s.itemset = c.itemset)) AS signature_matches
FROM candidates c LEFT JOIN parsed p ON p.candidate_id = c.candidate_id
GROUP BY c.config_id
