WITH cells(tbl, column_name, user_id, content, too_large) AS (
    SELECT 'users', 'screen_name', user_id, screen_name, length(screen_name) > 255 FROM stored_users
    UNION ALL
    SELECT 'users', 'description', user_id, description, strlen(description) > 65535 FROM stored_users
    UNION ALL
    SELECT 'contacts', unnest(['reply_count', 'retweet_count']), user_id, '',
        unnest([reply_count, retweet_count]) > 2147483647
    FROM stored_contacts
    UNION ALL
    SELECT 'contact_tweets', unnest(['tweet_text', 'all_tweet_texts']), user_id,
        unnest([tweet_text, all_tweet_texts]) AS content, strlen(content) > 16777215
    FROM stored_contact_tweets
    UNION ALL
    SELECT 'user_hashtags', 'hashtag', user_id, hashtag, length(hashtag) > 255 FROM stored_user_hashtags
    UNION ALL
    SELECT 'user_hashtags', 'tag_count', user_id, '', tag_count > 2147483647 FROM stored_user_hashtags
), checks AS (
    SELECT *, unnest(['backslash', 'separator', 'too_large']) AS problem,
        unnest([contains(content, chr(92)), regexp_matches(content, '[\t\n\r]'), too_large]) AS applies
    FROM cells
)
SELECT tbl, column_name, problem, count(*) AS affected, min(user_id) AS first_user_id
FROM checks
WHERE applies
GROUP BY ALL
