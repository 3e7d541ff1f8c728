WITH s AS (
  SELECT *, MIN(staging_id) OVER (PARTITION BY client_id, platform_id, client_order_id, email, name, first_name, last_name, status, amount, ordered_at, coupon_code, discount, tax, shipping, shipping_method, currency, payment_method, user_ip, plugin_version, user_agent, visitor_id, line_position, product_id, product_name, price, url, sku, product_type, quantity) AS first_id FROM order_staging
)
SELECT staging_id, len(reasons) = 0 AS valid, reasons FROM (
  SELECT staging_id, list_sort(list_filter([
    CASE WHEN client_order_id IS NULL THEN 'no_order_id' END,
    CASE WHEN staging_id > first_id THEN 'repeat' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN price IS NULL OR price < 0 THEN 'bad_price' END], lambda x: x IS NOT NULL)) AS reasons
  FROM s)
