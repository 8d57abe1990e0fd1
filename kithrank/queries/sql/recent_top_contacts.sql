WITH aged AS (
    SELECT *, date_diff('second', posted_at, max(posted_at) OVER ()) AS age
    FROM timed_edges WHERE posted_at IS NOT NULL AND user_id <> contacted_user_id
), strengths AS (
    SELECT user_id, contacted_user_id,
        round(sum(if(tweet_type = 'reply', 2, 1) * pow(0.5, age / 604800)), 6) AS strength
    FROM aged GROUP BY ALL
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY strength DESC, contacted_user_id DESC))::INTEGER AS rank,
    contacted_user_id, strength
FROM strengths
QUALIFY rank <= 10
