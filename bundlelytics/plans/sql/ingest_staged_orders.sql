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
, has_lines AS (
  SELECT DISTINCT client_order_id FROM shop_orders
  WHERE client_id = 1 AND order_key IN (SELECT order_key FROM shop_order_lines)
), lines AS (
  SELECT client_order_id, MIN(line_position) AS line_position, product_id, product_name, price, url,
         sku, product_type, quantity
  FROM order_staging
  WHERE client_id = 1 AND client_order_id IS NOT NULL
    AND client_order_id NOT IN (SELECT client_order_id FROM has_lines)
  GROUP BY client_order_id, product_id, product_name, price, url, sku, product_type, quantity
)
SELECT k.client_order_id, CAST(k.order_key AS BIGINT) AS order_key,
       CASE WHEN lower(k.email) IN (SELECT e FROM known) THEN lower(k.email) END AS customer_email,
       COALESCE(k.email IS NOT NULL AND lower(k.email) NOT IN (SELECT e FROM old_emails), FALSE) AS new_customer,
       (SELECT COUNT(*) FROM lines l WHERE l.client_order_id = k.client_order_id) AS line_count
FROM keyed k
