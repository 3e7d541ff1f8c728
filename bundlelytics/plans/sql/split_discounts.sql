-- Continues experiment_tables.inc
SELECT arm, order_key, total_discount, bundle_discount, CAST(other_discount AS DECIMAL(18,4)) AS other_discount, pct FROM sp
