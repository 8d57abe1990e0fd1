-- Reads undeleted_tweets in place of tweets.
SELECT * FROM keyed_serving_lines
