SELECT user_id, contacted_user_id, tweet_type,
    first(tweet_id ORDER BY created_at DESC, tweet_id DESC) AS shown_tweet_id,
    first(tweet_id ORDER BY posted_at DESC NULLS LAST, tweet_id DESC) AS newest_tweet_id,
    date_diff('second', first(posted_at ORDER BY created_at DESC), max(posted_at)) AS seconds_behind
FROM timed_edges
GROUP BY ALL
HAVING shown_tweet_id <> newest_tweet_id
