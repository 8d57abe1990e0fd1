SELECT tweet_id, line_id, created_at, lang, text, user_id, reply_to_user_id, rt_user_id
FROM judged_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY line_id) = 1
