SELECT user_id, regexp_replace(coalesce(COLUMNS(['screen_name', 'description']), ''), '[\t\n\r]', ' ', 'g')
FROM profile_observations
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, tweet_id DESC, is_author DESC) = 1
