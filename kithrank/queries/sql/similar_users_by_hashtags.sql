WITH tags AS (
    SELECT user_id, hashtag, count(*) OVER (PARTITION BY user_id) AS n
    FROM stored_user_hashtags WHERE tag_count > 0 QUALIFY n >= 5
), pairs AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_tags,
        shared_tags / (a.n + b.n - shared_tags) AS jaccard
    FROM tags a JOIN tags b ON a.hashtag = b.hashtag AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.n, b.n
)
SELECT *, EXISTS (
    SELECT 1 FROM stored_contacts
    WHERE least(user_id, contacted_user_id) = user_a AND greatest(user_id, contacted_user_id) = user_b
) AS in_contact
FROM pairs
WHERE jaccard >= 0.5
