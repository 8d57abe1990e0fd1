WITH ids AS (
    SELECT 'tweet' AS kind, tweet_id AS exact_id FROM clean_tweets
    UNION
    SELECT 'user', unnest([user_id, reply_to_user_id, rt_user_id]) FROM clean_tweets
), rounded AS (
    SELECT *, least(exact_id::DOUBLE::HUGEINT, 9223372036854775807)::BIGINT AS rounded_id
    FROM ids WHERE exact_id IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY kind, rounded_id) AS group_size FROM rounded QUALIFY group_size > 1
