SELECT * EXCLUDE (all_tweet_texts) FROM contact_texts
