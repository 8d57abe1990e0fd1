WITH fields AS (
    SELECT *, string_split(line, chr(9)) AS texts,
        [if(regexp_full_match(text, '[+-]?[0-9]+'), TRY_CAST(text AS BIGINT), NULL) FOR text IN texts] AS numbers
    FROM export_lines
), keyed AS (
    SELECT *, CASE folder
        WHEN 'users' THEN numbers[1]::VARCHAR
        WHEN 'contacts' THEN numbers[1] || ' ' || numbers[2]
        WHEN 'contact_tweets'
            THEN numbers[1] || ' ' || numbers[2] || if(texts[3] IN ('reply', 'retweet'), texts[3], NULL)
        WHEN 'user_hashtags' THEN numbers[1] || ' ' || texts[2]
    END AS row_key
    FROM fields
), judged AS (
    SELECT *, CASE
        WHEN file_name NOT LIKE 'part-%' THEN 'ignored'
        WHEN folder NOT IN ('users', 'contacts', 'contact_tweets', 'user_hashtags') THEN 'ignored'
        WHEN row_key IS NULL THEN 'bad_key'
        WHEN line_id > min(line_id) FILTER (file_name LIKE 'part-%') OVER (PARTITION BY folder, row_key)
            THEN 'duplicate'
        ELSE 'loaded'
    END AS outcome, if(outcome IN ('loaded', 'duplicate'), folder, NULL) AS bound_to
    FROM keyed
)
SELECT line_id, folder, outcome,
    if(bound_to IS NOT NULL, numbers[1], NULL) AS user_id,
    if(bound_to = 'users', texts[2], NULL) AS screen_name,
    if(bound_to = 'users', texts[3], NULL) AS description,
    if(bound_to IN ('contacts', 'contact_tweets'), numbers[2], NULL) AS contacted_user_id,
    if(bound_to = 'contacts', coalesce(numbers[3], 0), NULL) AS reply_count,
    if(bound_to = 'contacts', coalesce(numbers[4], 0), NULL) AS retweet_count,
    if(bound_to = 'contact_tweets', texts[3], NULL) AS tweet_type,
    if(bound_to = 'contact_tweets', texts[4], NULL) AS tweet_text,
    if(bound_to = 'contact_tweets', texts[5], NULL) AS all_tweet_texts,
    if(bound_to = 'user_hashtags', texts[2], NULL) AS hashtag,
    if(bound_to = 'user_hashtags', coalesce(numbers[3], 0), NULL) AS tag_count
FROM judged
