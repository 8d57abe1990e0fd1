SELECT * REPLACE (
    CASE WHEN tweet_id IS NOT NULL THEN least(tweet_id::DOUBLE::HUGEINT, 9223372036854775807) END::BIGINT
        AS tweet_id,
    CASE WHEN user_id IS NOT NULL THEN least(user_id::DOUBLE::HUGEINT, 9223372036854775807) END::BIGINT
        AS user_id,
    CASE WHEN reply_to_user_id IS NOT NULL THEN least(reply_to_user_id::DOUBLE::HUGEINT, 9223372036854775807) END::BIGINT
        AS reply_to_user_id,
    CASE WHEN rt_user_id IS NOT NULL THEN least(rt_user_id::DOUBLE::HUGEINT, 9223372036854775807) END::BIGINT
        AS rt_user_id
)
FROM tweets_from_lines
