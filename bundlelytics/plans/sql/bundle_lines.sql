-- Continues experiment_tables.inc
SELECT * FROM bl
