WITH old_keys(tbl, row_key) AS (
    SELECT 'users', user_id::VARCHAR FROM stored_users
    UNION ALL SELECT 'contacts', concat_ws(' ', user_id, contacted_user_id) FROM stored_contacts
    UNION ALL SELECT 'contact_tweets', concat_ws(' ', user_id, contacted_user_id, tweet_type) FROM stored_contact_tweets
    UNION ALL SELECT 'user_hashtags', concat_ws(' ', user_id, hashtag) FROM stored_user_hashtags
), new_keys(tbl, row_key) AS (
    SELECT 'users', user_id::VARCHAR FROM latest_profiles
    UNION ALL SELECT 'contacts', concat_ws(' ', user_id, contacted_user_id) FROM interaction_counts
    UNION ALL SELECT 'contact_tweets', concat_ws(' ', user_id, contacted_user_id, tweet_type) FROM contact_texts
    UNION ALL SELECT 'user_hashtags', concat_ws(' ', user_id, hashtag) FROM user_hashtag_counts
)
SELECT tbl, cnt AS rows_before,
    (SELECT count(*) FROM new_keys WHERE tbl = counts.tbl) AS rows_after,
    (SELECT count(*) FROM (FROM new_keys EXCEPT FROM old_keys) WHERE tbl = counts.tbl) AS keys_added,
    (SELECT count(*) FROM (FROM old_keys EXCEPT FROM new_keys) WHERE tbl = counts.tbl) AS keys_dropped
FROM table_row_counts counts
