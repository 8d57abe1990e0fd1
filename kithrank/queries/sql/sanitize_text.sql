SELECT tweet_id, regexp_replace(coalesce(COLUMNS(['text', 'screen_name', 'description']), ''), '[\t\n\r]', ' ', 'g')
FROM clean_tweets
