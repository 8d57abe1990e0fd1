SELECT request_id, contacted_user_id, phrase_hits FROM ranked_candidates
