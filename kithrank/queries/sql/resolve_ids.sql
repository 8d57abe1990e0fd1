SELECT line_id, tweet_id, user_id, reply_to_user_id, rt_user_id
FROM tweet_lines LEFT JOIN parse_tweet_lines USING (line_id)
