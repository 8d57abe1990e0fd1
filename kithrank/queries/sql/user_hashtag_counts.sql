SELECT user_id, hashtag, count(*) AS tag_count FROM drop_stop_hashtags GROUP BY ALL
