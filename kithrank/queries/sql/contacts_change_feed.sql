WITH exported AS (SELECT * FROM parse_export_lines WHERE folder = 'contacts' AND outcome = 'loaded')
SELECT user_id, contacted_user_id,
    CASE WHEN e.reply_count IS NULL THEN 'insert' WHEN s.reply_count IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    e.reply_count AS old_reply_count, e.retweet_count AS old_retweet_count,
    s.reply_count AS new_reply_count, s.retweet_count AS new_retweet_count
FROM exported e FULL JOIN weighted_contacts s USING (user_id, contacted_user_id)
WHERE e.reply_count IS DISTINCT FROM s.reply_count OR e.retweet_count IS DISTINCT FROM s.retweet_count
