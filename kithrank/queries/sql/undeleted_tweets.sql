SELECT * FROM tweets_from_lines ANTI JOIN noticed_ids USING (tweet_id)
