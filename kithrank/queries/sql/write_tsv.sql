SELECT 'users' AS folder, concat_ws(
    chr(9), user_id,
    regexp_replace(coalesce(screen_name, ''), '[\t\n\r]', ' ', 'g'),
    regexp_replace(coalesce(description, ''), '[\t\n\r]', ' ', 'g')
) AS line
FROM stored_users
UNION ALL
SELECT 'contacts', concat_ws(
    chr(9), user_id, contacted_user_id,
    coalesce(reply_count::VARCHAR, ''),
    coalesce(retweet_count::VARCHAR, '')
)
FROM stored_contacts
UNION ALL
SELECT 'contact_tweets', concat_ws(
    chr(9), user_id, contacted_user_id, tweet_type,
    regexp_replace(coalesce(tweet_text, ''), '[\t\n\r]', ' ', 'g'),
    regexp_replace(coalesce(all_tweet_texts, ''), '[\t\n\r]', ' ', 'g')
)
FROM stored_contact_tweets
UNION ALL
SELECT 'user_hashtags', concat_ws(
    chr(9), user_id,
    regexp_replace(coalesce(hashtag, ''), '[\t\n\r]', ' ', 'g'),
    coalesce(tag_count::VARCHAR, '')
)
FROM stored_user_hashtags
