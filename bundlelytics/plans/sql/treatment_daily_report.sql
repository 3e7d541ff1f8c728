-- Continues experiment_tables.inc
SELECT d.day, strftime(d.day, '%d %b %y') AS label,
       CAST(SUM(d.attributed_amount) AS DECIMAL(18,4)) AS attributed_amount,
       CAST(SUM(COALESCE(boa.bundle_amount, 0)) AS DECIMAL(18,4)) AS bundle_amount,
       CAST(SUM(COALESCE((SELECT SUM(core_price) FROM det WHERE det.order_key = d.order_key), 0)) AS DECIMAL(18,4)) AS core_price,
       COUNT(*) AS orders,
       CAST(SUM(d.bundle_discount) AS DECIMAL(18,4)) AS bundle_discount,
       CAST(SUM(d.other_discount) AS DECIMAL(18,4)) AS other_discount
FROM daily d LEFT JOIN boa ON boa.order_key = d.order_key
WHERE d.arm = 'treatment'
GROUP BY d.day
ORDER BY d.day
