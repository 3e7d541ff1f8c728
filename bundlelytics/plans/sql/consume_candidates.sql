SELECT candidate_id, config_id FROM candidates WHERE config_id IS DISTINCT FROM 11
