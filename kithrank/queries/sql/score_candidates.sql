SELECT request_id, contacted_user_id, interaction_score, hits, score FROM ranked_candidates
