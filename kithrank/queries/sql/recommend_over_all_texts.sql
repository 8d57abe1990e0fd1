WITH rescored AS (
    SELECT request_id, contacted_user_id, sum(t.phrase_hits + t.hashtag_hits)::BIGINT AS all_hits,
        round(interaction_score * (1 + ln(1 + all_hits)), 5) AS score
    FROM ranked_candidates JOIN text_hits t USING (request_id, contacted_user_id)
    WHERE NOT is_shown
    GROUP BY request_id, contacted_user_id, interaction_score
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, contacted_user_id DESC))::INTEGER AS rank,
    contacted_user_id, all_hits AS hits, score
FROM rescored
