SELECT target_id AS user_id, e.user_id AS contacted_user_id,
    count(DISTINCT tweet_id) FILTER (tweet_type = 'reply') AS reply_count,
    count(DISTINCT tweet_id) FILTER (tweet_type = 'retweet') AS retweet_count
FROM delivered_edges e
GROUP BY target_id, e.user_id
