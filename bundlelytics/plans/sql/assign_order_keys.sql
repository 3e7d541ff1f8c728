WITH first AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY client_order_id ORDER BY staging_id) AS rn
    FROM order_staging WHERE client_id = 1 AND client_order_id IS NOT NULL
  ) WHERE rn = 1
), new AS (
  SELECT * FROM first
  WHERE client_order_id NOT IN (SELECT client_order_id FROM shop_orders WHERE client_id = 1)
), old_emails AS (
  SELECT DISTINCT lower(email) AS e FROM customers WHERE email IS NOT NULL
), known AS (
  SELECT e FROM old_emails
  UNION SELECT lower(email) FROM order_staging WHERE client_id = 1 AND email IS NOT NULL
), keyed AS (
  SELECT *, (SELECT MAX(order_key) FROM shop_orders) + ROW_NUMBER() OVER (ORDER BY client_order_id) AS order_key
  FROM new
)
SELECT client_order_id, CAST(order_key AS BIGINT) AS order_key FROM keyed
