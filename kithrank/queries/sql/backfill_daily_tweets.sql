WITH stored AS (
    SELECT user_id, posted_at::DATE AS tweet_day, coalesce(received_at::DATE <= tweet_day, false) AS punctual
    FROM valid_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id
        ORDER BY punctual DESC, created_at, text, lang,
            list_transform(hashtags, lambda tag: coalesce('+' || tag, '')), user_id
    ) = 1
)
SELECT tweet_day, count(*) FILTER (punctual) AS on_time, count(*) FILTER (NOT punctual) AS added_late,
    count(*) AS total, count(DISTINCT user_id) AS authors
FROM stored
GROUP BY tweet_day
