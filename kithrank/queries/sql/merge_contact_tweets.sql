SELECT user_id, contacted_user_id, tweet_type, coalesce(b.tweet_text, s.tweet_text) AS tweet_text,
    coalesce(
        nullif(s.all_tweet_texts, '') || chr(1) || b.all_tweet_texts, b.all_tweet_texts, s.all_tweet_texts
    ) AS all_tweet_texts,
    CASE WHEN s.user_id IS NULL THEN 'inserted' WHEN b.user_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM stored_contact_tweets s FULL JOIN contact_texts b USING (user_id, contacted_user_id, tweet_type)
