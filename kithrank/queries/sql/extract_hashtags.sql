SELECT tweet_id, user_id, translate(tag, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS hashtag
FROM (SELECT tweet_id, user_id, unnest(hashtags) AS tag FROM clean_tweets)
WHERE tag <> ''
