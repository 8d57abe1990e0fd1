-- The clean tweets whose time is readable.
SELECT * FROM clean_tweets JOIN tweet_times USING (created_at)
