WITH h AS (
  SELECT feed_id, product_id, COUNT(DISTINCT product_key) AS n FROM products GROUP BY feed_id, product_id
)
SELECT p.product_key, len(r.reasons) = 0 AS valid, r.reasons FROM products p
JOIN h ON h.feed_id = p.feed_id AND h.product_id = p.product_id,
LATERAL (SELECT list_sort(list_filter([
    CASE WHEN p.price IS NULL THEN 'price_missing' END,
    CASE WHEN p.price < 0 OR p.special_price < 0 THEN 'negative_price' END,
    CASE WHEN p.status IS NULL OR p.client_status IS NULL THEN 'status_missing' END,
    CASE WHEN p.product_type IS NULL THEN 'type_missing' END,
    CASE WHEN h.n > 1 THEN 'duplicate_shop_id' END], lambda x: x IS NOT NULL)) AS reasons) r
