SELECT user_id, contacted_user_id, tweet_type,
    first(text ORDER BY created_at DESC, tweet_id DESC) AS tweet_text,
    string_agg(text, chr(1) ORDER BY tweet_id) AS all_tweet_texts
FROM timed_edges
GROUP BY ALL
