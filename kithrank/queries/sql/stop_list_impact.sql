SELECT hashtag, list_lines, count(tweet_id) AS uses, count(DISTINCT tweet_id) AS tweet_count,
    count(DISTINCT user_id) AS authors
FROM (SELECT hashtag, count(*) AS list_lines FROM stop_entries GROUP BY hashtag)
LEFT JOIN extract_hashtags USING (hashtag)
GROUP BY hashtag, list_lines
