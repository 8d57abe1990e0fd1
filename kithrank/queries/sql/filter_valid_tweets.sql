SELECT * FROM tweets
WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL AND created_at <> '' AND len(hashtags) > 0
    AND regexp_matches(text, '[^\pZ\x09-\x0d\x1c-\x1f\x85]')
