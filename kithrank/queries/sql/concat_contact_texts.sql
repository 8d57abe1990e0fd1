SELECT * EXCLUDE (tweet_text) FROM contact_texts
