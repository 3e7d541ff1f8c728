-- Continues experiment_tables.inc
SELECT arm, order_key, basket FROM bk
