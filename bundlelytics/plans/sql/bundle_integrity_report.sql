WITH per AS (
  SELECT bundle_id, COUNT(DISTINCT product_key) AS members, COUNT(*) AS n_rows,
         COUNT(DISTINCT CASE WHEN product_key NOT IN (SELECT product_key FROM products) THEN product_key END) AS unknown
  FROM bundle_items GROUP BY bundle_id
)
SELECT b.bundle_id, 'size_mismatch' AS issue, COALESCE(per.members, 0) AS detail
FROM bundles b LEFT JOIN per ON per.bundle_id = b.bundle_id
WHERE b.product_count <> COALESCE(per.members, 0)
UNION ALL
SELECT b.bundle_id, 'unknown_member', per.unknown FROM bundles b JOIN per ON per.bundle_id = b.bundle_id
WHERE per.unknown > 0
UNION ALL
SELECT per.bundle_id, 'orphan_items', per.n_rows FROM per
WHERE per.bundle_id NOT IN (SELECT bundle_id FROM bundles)
UNION ALL
SELECT b.bundle_id, 'repeated_member', per.n_rows - per.members FROM bundles b JOIN per ON per.bundle_id = b.bundle_id
WHERE per.n_rows > per.members
