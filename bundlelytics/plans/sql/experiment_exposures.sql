-- Continues experiment_tables.inc
SELECT arm, visitor_id, product_ids, event_time FROM expo
