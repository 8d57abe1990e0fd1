SELECT hashtag, tweet_id, user_id FROM extract_hashtags ANTI JOIN stop_entries USING (hashtag)
