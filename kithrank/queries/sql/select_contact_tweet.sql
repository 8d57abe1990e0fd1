SELECT request_id, contacted_user_id, tweet_text FROM ranked_candidates
