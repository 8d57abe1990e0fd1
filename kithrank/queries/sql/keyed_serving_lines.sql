-- Every row of the four tables built from tweets as a line, with its key.
WITH parts(tbl, row_key, rest) AS (
    SELECT 'users', user_id::VARCHAR, concat_ws(chr(9), screen_name, description) FROM latest_profiles
    UNION ALL
    SELECT 'contacts', concat_ws(chr(9), user_id, contacted_user_id), concat_ws(chr(9), reply_count, retweet_count)
    FROM interaction_counts
    UNION ALL
    SELECT 'contact_tweets', concat_ws(chr(9), user_id, contacted_user_id, tweet_type),
        concat_ws(chr(9), tweet_text, all_tweet_texts)
    FROM contact_texts
)
SELECT tbl, row_key, concat_ws(chr(9), row_key, rest) AS line FROM parts
UNION ALL
SELECT 'user_hashtags', concat_ws(chr(9), user_id, hashtag),
    concat_ws(chr(9), user_id, regexp_replace(hashtag, '[\t\n\r]', ' ', 'g'), tag_count)
FROM user_hashtag_counts
