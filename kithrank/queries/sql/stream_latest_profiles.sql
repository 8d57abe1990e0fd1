WITH sightings AS (
    SELECT unnest([user_id, rt_user_id]) AS user_id,
        regexp_replace(coalesce(unnest([screen_name, rt_screen_name]), ''), '[\t\n\r]', ' ', 'g') AS screen_name,
        regexp_replace(coalesce(unnest([description, rt_description]), ''), '[\t\n\r]', ' ', 'g') AS description,
        posted_at AS seen_at, tweet_id, unnest([true, false]) AS is_author
    FROM valid_deliveries
)
SELECT * EXCLUDE (is_author) FROM sightings
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY seen_at DESC NULLS LAST, tweet_id DESC, is_author DESC, screen_name DESC, description DESC
) = 1
