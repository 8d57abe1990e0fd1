WITH replies AS (
    SELECT DISTINCT tweet_id, user_id, posted_at,
        least(user_id, reply_to_user_id) AS user_a, greatest(user_id, reply_to_user_id) AS user_b
    FROM valid_deliveries WHERE posted_at IS NOT NULL AND user_id <> reply_to_user_id
), gaps AS (
    SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY user_a, user_b ORDER BY posted_at) AS gap FROM replies
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECONDS) OVER (PARTITION BY user_a, user_b ORDER BY posted_at) AS n
    FROM gaps
)
SELECT user_a, user_b, min(posted_at) AS started_at, max(posted_at) AS ended_at,
    count(*) FILTER (user_id = user_a) AS replies_from_a, count(*) FILTER (user_id = user_b) AS replies_from_b
FROM numbered
GROUP BY user_a, user_b, n
