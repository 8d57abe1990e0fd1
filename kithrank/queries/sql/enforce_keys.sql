SELECT
    folder AS tbl, user_id, contacted_user_id, tweet_type, hashtag, screen_name, description,
    reply_count, retweet_count, tweet_text, all_tweet_texts, tag_count
FROM parse_export_lines
WHERE outcome = 'loaded'
