WITH adoptions AS (
    SELECT hashtag, user_id, min(posted_at) AS adopted_at
    FROM drop_stop_hashtags JOIN timed_tweets USING (tweet_id, user_id) GROUP BY ALL
)
SELECT hashtag, count(*) AS adopters,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM links JOIN adoptions earlier USING (user_id)
        WHERE contacted_user_id = a.user_id AND earlier.hashtag = a.hashtag AND earlier.adopted_at < a.adopted_at
    )) AS exposed,
    min(adopted_at) AS first_used_at, first(user_id ORDER BY adopted_at, user_id) AS first_user_id
FROM adoptions a
GROUP BY hashtag
