SELECT * EXCLUDE (line_id) FROM parse_tweet_lines
