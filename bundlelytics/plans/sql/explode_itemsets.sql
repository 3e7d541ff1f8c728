WITH 
tok AS (
  SELECT candidate_id, UNNEST(string_split(COALESCE(itemset, ''), ',')) AS t,
         generate_subscripts(string_split(COALESCE(itemset, ''), ','), 1) AS idx
  FROM candidates
), parsed AS (
  SELECT candidate_id, idx, TRY_CAST(trim(t) AS BIGINT) AS product_key FROM tok
), items AS (
  SELECT candidate_id, product_key,
         CAST(ROW_NUMBER() OVER (PARTITION BY candidate_id ORDER BY idx) AS INTEGER) AS position
  FROM parsed WHERE product_key IS NOT NULL
)
SELECT candidate_id, position, product_key, position = 1 AS is_anchor FROM items
