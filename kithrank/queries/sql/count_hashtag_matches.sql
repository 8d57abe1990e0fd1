SELECT request_id, contacted_user_id, hashtag_hits FROM ranked_candidates
