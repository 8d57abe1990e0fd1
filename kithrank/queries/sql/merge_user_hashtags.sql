WITH merged AS (
    SELECT user_id, hashtag, coalesce(s.tag_count, 0) + coalesce(b.tag_count, 0) AS total, CASE
        WHEN s.hashtag IN (SELECT hashtag FROM stop_entries) THEN 'deleted'
        WHEN s.user_id IS NULL THEN 'inserted'
        WHEN b.user_id IS NULL THEN 'kept'
        ELSE 'updated'
    END AS outcome
    FROM stored_user_hashtags s FULL JOIN user_hashtag_counts b USING (user_id, hashtag)
)
SELECT user_id, hashtag, if(outcome = 'deleted', 0, total) AS tag_count, outcome FROM merged
