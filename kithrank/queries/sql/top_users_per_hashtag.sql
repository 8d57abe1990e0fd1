SELECT hashtag, (row_number() OVER (PARTITION BY hashtag ORDER BY tag_count DESC, user_id DESC))::INTEGER AS rank,
    user_id, tag_count::BIGINT AS tag_count, count(*) OVER (PARTITION BY hashtag) AS tag_users,
    tag_count / sum(tag_count) OVER (PARTITION BY hashtag) AS use_share
FROM stored_user_hashtags
WHERE tag_count > 0
QUALIFY rank <= 5
