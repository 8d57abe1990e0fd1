SELECT * EXCLUDE (received_at, posted_at) FROM valid_deliveries
QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY created_at, text, lang, list_transform(hashtags, lambda tag: coalesce('+' || tag, '')), user_id,
        screen_name NULLS FIRST, description NULLS FIRST, reply_to_user_id NULLS FIRST,
        rt_user_id NULLS FIRST, rt_screen_name NULLS FIRST, rt_description NULLS FIRST
) = 1
