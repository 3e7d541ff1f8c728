-- Continues experiment_tables.inc
SELECT order_key, bundle_id, line_id, price FROM core
