-- The users table in true time order.
SELECT user_id, regexp_replace(coalesce(COLUMNS(['screen_name', 'description']), ''), '[\t\n\r]', ' ', 'g')
FROM profile_observations LEFT JOIN tweet_times USING (created_at)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC NULLS LAST, tweet_id DESC, is_author DESC) = 1
