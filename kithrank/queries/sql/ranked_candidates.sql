-- Every candidate of every request, with all that its score is made of.
WITH chosen AS (
    SELECT request_id, user_id, contact_type, contacted_user_id, tweet_type, tweet_text, weight
    FROM well_formed_requests
    JOIN weighted_contacts USING (user_id)
    JOIN stored_contact_tweets USING (user_id, contacted_user_id)
    WHERE weight > 0 AND contact_type IN ('both', tweet_type)
    QUALIFY row_number() OVER (PARTITION BY request_id, contacted_user_id ORDER BY tweet_type = 'retweet') = 1
)
SELECT *, phrase_hits + hashtag_hits AS hits, ln(1 + weight) AS interaction_score,
    round(interaction_score * (1 + ln(1 + hits)), 5) AS score,
    (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, contacted_user_id DESC))::INTEGER AS rank
FROM chosen JOIN keyword_hits USING (request_id, contacted_user_id, tweet_type)
