SELECT config_id, client_id,
       CAST(COALESCE(upsell_limit_pct, 0) AS DECIMAL(12,4)) AS limit_pct,
       CAST(1 + COALESCE(upsell_limit_pct, 0) / 100 AS DECIMAL(18,6)) AS max_partner_factor
FROM bundle_configs
