WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS n FROM (SELECT DISTINCT tweet_id, hashtag FROM drop_stop_hashtags)
)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS together, a.n AS tweets_a, b.n AS tweets_b,
    count(*) * (SELECT count(DISTINCT tweet_id) FROM tagged) / (a.n * b.n) AS lift
FROM tagged a JOIN tagged b ON a.tweet_id = b.tweet_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.n, b.n
HAVING together >= 2
