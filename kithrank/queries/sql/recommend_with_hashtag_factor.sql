WITH rescored AS (
    SELECT request_id, contacted_user_id,
        if(user_id = contacted_user_id, 1, 1 + ln(1 + shared_tags)) AS hashtag_factor,
        round(interaction_score * hashtag_factor * (1 + ln(1 + hits)), 5) AS score
    FROM ranked_candidates JOIN shared_hashtag_overlap USING (user_id, contacted_user_id)
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, contacted_user_id DESC))::INTEGER AS rank,
    contacted_user_id, hashtag_factor, score
FROM rescored
