WITH keys AS (
  SELECT product_key, min(product_key) OVER (PARTITION BY feed_id, product_id) AS kept_key FROM products
), members AS (
  SELECT bundle_id, list_sort(list(DISTINCT kept_key)) AS members
  FROM bundle_items JOIN keys USING (product_key) WHERE bundle_id IN (SELECT bundle_id FROM bundles) GROUP BY bundle_id
), sized AS (
  SELECT b.*, members, CASE WHEN status = 1 AND members IS NOT NULL
    THEN min(bundle_id) OVER (PARTITION BY config_id, members, coalesce(status, 0) = 1) ELSE bundle_id END AS kept_id
  FROM bundles b LEFT JOIN members USING (bundle_id)
), folded AS (
  SELECT kept_id, max(purchase_count) AS purchase_count, list(bundle_id ORDER BY bundle_id) FILTER (bundle_id <> kept_id) AS folded
  FROM sized GROUP BY kept_id
)
SELECT bundle_id, config_id, status, coalesce(len(members), 0)::BIGINT AS product_count, f.purchase_count,
       coalesce(members, []::BIGINT[]) AS members, coalesce(folded, []::BIGINT[]) AS folded
FROM sized JOIN folded f ON f.kept_id = sized.bundle_id
