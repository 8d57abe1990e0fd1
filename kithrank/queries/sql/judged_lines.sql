-- Every input line with its tweet and the first rule that it breaks.
SELECT l.line_id, l.file_name, l.line, p.* EXCLUDE (line_id),
    CASE
        WHEN p.line_id IS NULL THEN 'malformed'
        WHEN tweet_id IS NULL THEN 'no_tweet_id'
        WHEN user_id IS NULL THEN 'no_user_id'
        WHEN coalesce(created_at, '') = '' THEN 'no_created_at'
        WHEN NOT regexp_matches(coalesce(text, ''), '[^\pZ\x09-\x0d\x1c-\x1f\x85]') THEN 'blank_text'
        WHEN coalesce(len(hashtags), 0) = 0 THEN 'no_hashtags'
        WHEN coalesce(lang, '') NOT IN ('ar', 'en', 'fr', 'in', 'pt', 'es', 'tr', 'ja') THEN 'language'
    END AS reason
FROM tweet_lines l LEFT JOIN parse_tweet_lines p ON l.line_id = p.line_id
