WITH replies AS (
    SELECT * FROM timed_tweets WHERE reply_to_user_id <> user_id
), waits AS (
    SELECT q.reply_to_user_id AS user_id, min(date_diff('second', q.posted_at, a.posted_at)) AS wait
    FROM replies q LEFT JOIN replies a ON a.user_id = q.reply_to_user_id AND a.reply_to_user_id = q.user_id
        AND a.posted_at > q.posted_at AND a.posted_at <= q.posted_at + INTERVAL 1 DAY
    GROUP BY q.tweet_id, q.reply_to_user_id
)
SELECT user_id, count(*) AS replies_received, count(wait) AS answered,
    median(wait) AS median_wait, max(wait) AS max_wait
FROM waits
GROUP BY user_id
