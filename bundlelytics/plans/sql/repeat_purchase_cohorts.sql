WITH shoppers AS (
  SELECT customer_id, CASE WHEN email IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY lower(email)) END AS shopper FROM customers
), paid AS (
  SELECT o.*, coalesce(shopper, customer_id) AS shopper, date_trunc('month', ordered_at)::DATE AS month
  FROM shop_orders o LEFT JOIN shoppers USING (customer_id)
  WHERE lower(status) IN ('complete', 'processing') AND customer_id <> 0
), firsts AS (
  SELECT DISTINCT ON (client_id, shopper) client_id, shopper, month AS cohort, EXISTS (
    FROM bundle_orders b JOIN bundles USING (bundle_id) JOIN bundle_configs c USING (config_id)
    WHERE c.client_id = paid.client_id AND b.client_order_id = paid.client_order_id) AS with_bundle
  FROM paid ORDER BY client_id, shopper, ordered_at, order_key
), found AS (
  SELECT client_id, cohort, with_bundle, date_diff('month', cohort, month)::INTEGER AS month_offset,
         count(DISTINCT shopper) AS active, sum(amount)::DECIMAL(18,4) AS revenue
  FROM paid JOIN firsts USING (client_id, shopper) GROUP BY ALL
)
SELECT found.*, shoppers, active / shoppers AS share
FROM found JOIN (SELECT client_id, cohort, with_bundle, count(*) AS shoppers FROM firsts GROUP BY ALL) USING (client_id, cohort, with_bundle)
