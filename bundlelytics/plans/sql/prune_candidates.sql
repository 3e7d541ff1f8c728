SELECT candidate_id, config_id, purchase_count FROM candidates
WHERE NOT COALESCE(purchase_count < 2 OR (config_id = 17 AND item_count > 2), FALSE)
