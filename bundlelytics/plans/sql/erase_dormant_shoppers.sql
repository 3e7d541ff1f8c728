WITH gone AS (
  SELECT customer_id FROM customers WHERE customer_id <> 0
    AND customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE ordered_at >= TIMESTAMP '2025-07-01')
), visitors AS (
  SELECT lower(visitor_id) AS visitor FROM shop_orders WHERE visitor_id <> ''
  GROUP BY ALL HAVING bool_and(customer_id IN (SELECT customer_id FROM gone))
)
SELECT 'customers' AS table_name, customer_id AS row_id, 'removed' AS action FROM gone
UNION ALL SELECT 'shop_orders', order_key, 'blanked' FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM gone)
UNION ALL SELECT DISTINCT 'storefront_events', event_id, 'blanked' FROM storefront_events WHERE lower(visitor_id) IN (SELECT visitor FROM visitors)
