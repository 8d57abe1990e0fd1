-- Reads tweets_with_rounded_ids in place of tweets.
SELECT * FROM keyed_serving_lines
