-- Continues experiment_tables.inc
, per_order AS (
  SELECT att.arm, order_key, visitor, coalesce(sum(total), 0)::DOUBLE AS value FROM att JOIN o USING (order_key) GROUP BY ALL
), per_visitor AS (
  SELECT arm, visitor_id, (SELECT sum(value) FROM per_order p WHERE p.arm = x.arm AND p.visitor = x.visitor_id) AS value
  FROM (SELECT DISTINCT arm, visitor_id FROM expo) x
), units AS (
  SELECT 'conversion' AS metric, arm, (value IS NOT NULL)::INT::DOUBLE AS value FROM per_visitor
  UNION ALL SELECT 'visitor_revenue', arm, coalesce(value, 0) FROM per_visitor
  UNION ALL SELECT 'order_value', arm, value FROM per_order
), found AS (
  SELECT metric, avg(value) FILTER (arm = 'treatment') AS treatment, avg(value) FILTER (arm = 'control') AS control,
         sqrt(var_samp(value) FILTER (arm = 'treatment') / count(*) FILTER (arm = 'treatment')
              + var_samp(value) FILTER (arm = 'control') / count(*) FILTER (arm = 'control')) AS std_error
  FROM (VALUES ('conversion'), ('visitor_revenue'), ('order_value')) m(metric) LEFT JOIN units USING (metric) GROUP BY metric
)
SELECT metric, treatment, control, treatment - control AS difference, std_error, treatment - control - 1.96 * std_error AS low,
       treatment - control + 1.96 * std_error AS high, low > 0 OR high < 0 AS significant
FROM found
