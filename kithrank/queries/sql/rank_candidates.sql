SELECT request_id, contacted_user_id, score, rank FROM ranked_candidates
