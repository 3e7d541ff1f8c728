-- Continues experiment_tables.inc
SELECT day, strftime(day, '%d %b %y') AS label,
       CAST(SUM(attributed_amount) AS DECIMAL(18,4)) AS attributed_amount, COUNT(*) AS orders,
       CAST(SUM(other_discount) AS DECIMAL(18,4)) AS other_discount
FROM daily WHERE arm = 'control'
GROUP BY day
ORDER BY day
