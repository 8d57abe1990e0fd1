SELECT hashtag, (row_number() OVER (ORDER BY authors DESC, hashtag))::INTEGER AS rank, authors,
    authors / (SELECT count(DISTINCT user_id) FROM clean_tweets) AS author_share,
    hashtag IN (SELECT hashtag FROM stop_entries) AS already_listed
FROM (SELECT hashtag, count(DISTINCT user_id) AS authors FROM extract_hashtags GROUP BY hashtag)
QUALIFY rank <= 100
