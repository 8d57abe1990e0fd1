SELECT user_id,
    (SELECT count(*) FROM stored_users t WHERE t.user_id = c.user_id) AS users_removed,
    (SELECT count(*) FROM stored_contacts t WHERE c.user_id IN (t.user_id, t.contacted_user_id)) AS contacts_removed,
    (SELECT count(*) FROM stored_contact_tweets t WHERE c.user_id IN (t.user_id, t.contacted_user_id))
        AS contact_tweets_removed,
    (SELECT count(*) FROM stored_user_hashtags t WHERE t.user_id = c.user_id) AS user_hashtags_removed
FROM (SELECT DISTINCT user_id FROM noticed_ids WHERE user_id IS NOT NULL) c
