WITH daily AS (
    SELECT posted_at::DATE AS tweet_day, hashtag, count(DISTINCT user_id) AS authors
    FROM drop_stop_hashtags JOIN timed_tweets USING (tweet_id, user_id) GROUP BY ALL
), compared AS (
    SELECT d.tweet_day, d.hashtag, d.authors, coalesce(sum(p.authors), 0)::BIGINT AS prior_authors,
        7 * d.authors / (prior_authors + 7) AS rise
    FROM daily d LEFT JOIN daily p ON p.hashtag = d.hashtag AND d.tweet_day - p.tweet_day BETWEEN 1 AND 7
    GROUP BY d.tweet_day, d.hashtag, d.authors
)
SELECT tweet_day,
    (row_number() OVER (PARTITION BY tweet_day ORDER BY rise DESC, authors DESC, hashtag))::INTEGER AS rank,
    hashtag, authors, prior_authors, rise
FROM compared
QUALIFY rank <= 10
