SELECT request_id, rank, contacted_user_id, screen_name, description, tweet_text, score
FROM ranked_candidates JOIN attach_profiles USING (request_id, contacted_user_id)
