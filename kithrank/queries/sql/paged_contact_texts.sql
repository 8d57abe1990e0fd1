WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, contacted_user_id, tweet_type ORDER BY tweet_id) AS place
    FROM timed_edges
)
SELECT user_id, contacted_user_id, tweet_type, (place + 99) // 100 AS page,
    string_agg(text, chr(1) ORDER BY tweet_id) AS tweet_texts
FROM numbered
GROUP BY ALL
