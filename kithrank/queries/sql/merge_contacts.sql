SELECT user_id, contacted_user_id,
    coalesce(s.reply_count, 0) + coalesce(b.reply_count, 0) AS reply_count,
    coalesce(s.retweet_count, 0) + coalesce(b.retweet_count, 0) AS retweet_count,
    CASE WHEN s.user_id IS NULL THEN 'inserted' WHEN b.user_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM stored_contacts s FULL JOIN interaction_counts b USING (user_id, contacted_user_id)
