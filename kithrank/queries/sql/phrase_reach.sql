WITH phrases AS (
    SELECT phrase, count(*) AS calls FROM well_formed_requests GROUP BY phrase
), texts AS (
    SELECT regexp_replace(text, '[\t\n\r]', ' ', 'g') AS text FROM clean_tweets
)
SELECT phrase, calls, count(text) AS tweet_count,
    coalesce(sum(len([i FOR i IN range(1, length(text) + 1) IF substr(text, i, length(phrase)) = phrase])), 0)::BIGINT
        AS hits
FROM phrases LEFT JOIN texts ON contains(text, phrase)
GROUP BY phrase, calls
