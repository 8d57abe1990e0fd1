SELECT ['day_lang', 'day', 'lang', 'all'][1 + grouping(tweet_day, lang)] AS grain, tweet_day, lang,
    count(*) AS tweet_count, count(DISTINCT user_id) AS authors,
    count(reply_to_user_id) AS replies, count(rt_user_id) AS retweets
FROM (SELECT *, posted_at::DATE AS tweet_day FROM clean_tweets LEFT JOIN tweet_times USING (created_at))
GROUP BY CUBE (tweet_day, lang)
HAVING count(*) > 0
