-- The valid rows before deduplication, with their time where it is readable.
SELECT v.*, posted_at
FROM filter_valid_tweets v LEFT JOIN tweet_times USING (created_at)
WHERE lang IN ('ar', 'en', 'fr', 'in', 'pt', 'es', 'tr', 'ja')
