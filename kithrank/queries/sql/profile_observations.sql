SELECT tweet_id, created_at, user_id, screen_name, description, true AS is_author FROM clean_tweets
UNION ALL
SELECT tweet_id, created_at, rt_user_id, rt_screen_name, rt_description, false FROM clean_tweets
WHERE rt_user_id IS NOT NULL
