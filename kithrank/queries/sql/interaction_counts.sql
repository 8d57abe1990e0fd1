SELECT recipient_id AS user_id, sender_id AS contacted_user_id,
    count(*) FILTER (tweet_type = 'reply') AS reply_count,
    count(*) FILTER (tweet_type = 'retweet') AS retweet_count,
    ln(1 + 2 * reply_count + retweet_count) AS interaction_score
FROM contact_edges
GROUP BY recipient_id, sender_id
