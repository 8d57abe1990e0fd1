SELECT file_name,
    count(*) AS total_lines,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason NOT IN ('malformed', 'language')) AS invalid,
    count(*) FILTER (reason = 'language') AS wrong_language,
    count(*) FILTER (reason IS NULL AND firsts.line_id IS NULL) AS duplicates,
    count(firsts.line_id) AS new_tweets
FROM judged_lines j LEFT JOIN stream_ingest_tweet_lines firsts ON j.line_id = firsts.line_id
GROUP BY file_name
