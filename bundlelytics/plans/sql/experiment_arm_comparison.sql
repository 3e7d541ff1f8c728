-- Continues experiment_tables.inc
, arms(arm) AS (VALUES ('treatment'), ('control'))
SELECT a.arm,
       (SELECT COUNT(DISTINCT visitor_id) FROM expo x WHERE x.arm = a.arm) AS exposed_visitors,
       (SELECT COUNT(DISTINCT order_key) FROM pr WHERE pr.arm = a.arm) AS orders,
       CAST(COALESCE((SELECT SUM(attributed_amount) FROM pr WHERE pr.arm = a.arm), 0) AS DECIMAL(18,4)) AS attributed_amount,
       CAST(COALESCE((SELECT SUM(other_discount) FROM pr WHERE pr.arm = a.arm), 0) AS DECIMAL(18,4)) AS other_discount,
       CAST(CASE WHEN a.arm = 'treatment' THEN COALESCE((SELECT SUM(boa.bundle_amount) FROM pr JOIN boa ON boa.order_key = pr.order_key WHERE pr.arm = 'treatment'), 0) ELSE 0 END AS DECIMAL(18,4)) AS bundle_amount,
       CAST(CASE WHEN a.arm = 'treatment' THEN COALESCE((SELECT SUM(bundle_discount) FROM pr WHERE pr.arm = 'treatment'), 0) ELSE 0 END AS DECIMAL(18,4)) AS bundle_discount
FROM arms a
