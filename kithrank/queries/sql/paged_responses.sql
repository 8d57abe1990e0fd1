SELECT request_id, ((rank + 49) // 50)::BIGINT AS page,
    string_agg(concat_ws(chr(9), contacted_user_id, screen_name, description, tweet_text), chr(10) ORDER BY rank)
        AS body
FROM recommend_contacts
GROUP BY ALL
