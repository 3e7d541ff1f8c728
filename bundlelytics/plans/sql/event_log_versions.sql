WITH log AS (
  SELECT DISTINCT ON (event_id) *, date_trunc('month', received_at)::DATE AS month FROM storefront_events ORDER BY event_id, received_at
), months AS (
  SELECT month, row_number() OVER (ORDER BY month) AS version
  FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month FROM storefront_events)
), events AS (
  SELECT version AS added, CASE WHEN client_id = 1 AND event_type = 'bundle_request' AND visitor_id = '' THEN version + 1 END AS deleted
  FROM log JOIN months USING (month)
)
SELECT version, month, count(*) FILTER (added = version) AS added, count(*) FILTER (deleted = version) AS deleted,
       count(*) FILTER (added <= version AND coalesce(deleted > version, true)) AS events
FROM months LEFT JOIN events ON true
GROUP BY version, month
