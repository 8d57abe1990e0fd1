WITH counts AS (
    SELECT user_id, contacted_user_id, unnest(['reply', 'retweet']) AS tweet_type,
        unnest([reply_count, retweet_count]) AS counted
    FROM weighted_contacts
), texts AS (
    SELECT * FROM counts LEFT JOIN stored_contact_tweets USING (user_id, contacted_user_id, tweet_type)
)
SELECT user_id, contacted_user_id, 'no_profile' AS problem FROM stored_contacts
WHERE contacted_user_id NOT IN (SELECT user_id FROM stored_users)
UNION
SELECT user_id, contacted_user_id, 'no_weight' FROM weighted_contacts WHERE weight <= 0
UNION
SELECT user_id, contacted_user_id, 'no_' || tweet_type || '_text' FROM texts WHERE counted > 0 AND tweet_text IS NULL
UNION
SELECT user_id, contacted_user_id, 'no_contact'
FROM stored_contact_tweets ANTI JOIN stored_contacts USING (user_id, contacted_user_id)
UNION
SELECT user_id, contacted_user_id, 'count_mismatch' FROM texts
WHERE len(string_split(all_tweet_texts, chr(1))) <> counted
