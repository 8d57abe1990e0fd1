-- Each request's hits in every text of the requested types: the one shown, and those of the history.
-- DuckDB lower-cases letter by letter, so the one capital that becomes two characters is expanded first.
WITH texts AS (
    SELECT user_id, contacted_user_id, tweet_type, true AS is_shown, tweet_text AS text FROM stored_contact_tweets
    UNION ALL
    SELECT user_id, contacted_user_id, tweet_type, false,
        unnest(coalesce(string_split(all_tweet_texts, chr(1)), [tweet_text]))
    FROM stored_contact_tweets
), searched AS (
    SELECT *, lower(replace(text, 'İ', 'i' || chr(775))) AS lowered,
        '#' || lower(replace(hashtag, 'İ', 'i' || chr(775))) AS tag
    FROM well_formed_requests JOIN texts USING (user_id)
    WHERE contact_type IN ('both', tweet_type) AND text IS NOT NULL
)
SELECT request_id, contacted_user_id, tweet_type, is_shown,
    len([i FOR i IN range(1, length(text) + 1) IF substr(text, i, length(phrase)) = phrase]) AS phrase_hits,
    len([
        i FOR i IN range(1, length(lowered) + 1)
        IF substr(lowered, i, length(tag)) = tag AND NOT (
            regexp_matches(lowered[i + length(tag)], '[\pL\p{Nd}]') AND unicode(lowered[i + length(tag)]) < 65536
        )
    ]) AS hashtag_hits
FROM searched
