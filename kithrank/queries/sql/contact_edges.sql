SELECT * FROM (
    SELECT tweet_id, unnest(['reply', 'retweet']) AS tweet_type,
        unnest([reply_to_user_id, rt_user_id]) AS recipient_id, user_id AS sender_id, created_at, text,
        [
            translate(tag, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR tag IN hashtags IF tag <> ''
        ] AS hashtags
    FROM clean_tweets
)
WHERE recipient_id IS NOT NULL
