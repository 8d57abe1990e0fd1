WITH spans AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY posted_at RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING
    ) AS in_span
    FROM timed_tweets
)
SELECT user_id, count(*) AS tweet_count, max(in_span) AS peak_tweets,
    first(posted_at ORDER BY in_span DESC, posted_at) AS peak_start, count(*) - count(DISTINCT text) AS repeated_texts
FROM spans
GROUP BY user_id
