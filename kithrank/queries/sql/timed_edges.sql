-- The edges under the serving tables' column names, with their time where it is readable.
SELECT recipient_id AS user_id, sender_id AS contacted_user_id, tweet_type, tweet_id, created_at, posted_at,
    regexp_replace(text, '[\t\n\r]', ' ', 'g') AS text
FROM contact_edges LEFT JOIN tweet_times USING (created_at)
