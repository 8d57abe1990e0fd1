-- Reads tweets_from_lines in place of tweets.
SELECT * FROM contact_texts
