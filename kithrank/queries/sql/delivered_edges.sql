-- The replies and retweets of the valid rows, before deduplication.
SELECT * FROM (
    SELECT *, unnest(['reply', 'retweet']) AS tweet_type, unnest([reply_to_user_id, rt_user_id]) AS target_id
    FROM valid_deliveries
)
WHERE target_id IS NOT NULL
