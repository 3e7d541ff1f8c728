-- Continues experiment_tables.inc
, v AS (SELECT arm, COUNT(DISTINCT visitor_id) AS n FROM expo GROUP BY arm)
, c AS (SELECT COALESCE((SELECT n FROM v WHERE arm = 'treatment'), 0) AS treatment,
               COALESCE((SELECT n FROM v WHERE arm = 'control'), 0) AS control)
SELECT treatment, control, control / (treatment + control) AS control_share,
       (control / (treatment + control) - 0.25) / sqrt(0.25 * 0.75 / (treatment + control)) AS z
FROM c
