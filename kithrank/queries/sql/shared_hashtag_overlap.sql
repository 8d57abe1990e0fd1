WITH tags AS (
    SELECT user_id, map(list(hashtag), list(tag_count::BIGINT)) AS uses
    FROM stored_user_hashtags WHERE tag_count > 0 GROUP BY user_id
), compared AS (
    SELECT c.user_id, contacted_user_id, cardinality(a.uses) + cardinality(b.uses) AS both_sizes,
        [a.uses[tag] + b.uses[tag] FOR tag IN list_intersect(map_keys(a.uses), map_keys(b.uses))] AS shared
    FROM stored_contacts c
    LEFT JOIN tags a ON a.user_id = c.user_id
    LEFT JOIN tags b ON b.user_id = contacted_user_id
)
SELECT user_id, contacted_user_id, coalesce(len(shared), 0) AS shared_tags,
    coalesce(list_sum(shared), 0)::BIGINT AS shared_uses,
    coalesce(shared_tags / (both_sizes - shared_tags), 0) AS jaccard
FROM compared
