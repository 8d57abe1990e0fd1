-- DuckDB lower-cases letter by letter, so the one capital that becomes two characters is expanded first.
WITH uses AS (
    SELECT tweet_id, lower(replace(text, 'İ', 'i' || chr(775))) AS lowered,
        lower(replace(unnest(hashtags), 'İ', 'i' || chr(775))) AS hashtag
    FROM clean_tweets
)
SELECT tweet_id, hashtag, count(*) AS listed,
    len(list_filter(range(1, length(lowered) + 1), lambda i: (
        substr(lowered, i, length(hashtag) + 1) = '#' || hashtag
        AND NOT (
            regexp_matches(lowered[i + length(hashtag) + 1], '[\pL\p{Nd}]')
            AND unicode(lowered[i + length(hashtag) + 1]) < 65536
        )
    ))) AS in_text
FROM uses
WHERE hashtag <> ''
GROUP BY tweet_id, hashtag, lowered
HAVING listed <> in_text
