SELECT email, staging_id, name, first_name, last_name FROM (
  SELECT lower(email) AS email, staging_id, name, first_name, last_name,
         ROW_NUMBER() OVER (PARTITION BY lower(email) ORDER BY staging_id DESC) AS rn
  FROM order_staging WHERE client_id = 1 AND email IS NOT NULL
) WHERE rn = 1
