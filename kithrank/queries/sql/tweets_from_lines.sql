-- The parsed input lines, in the shape of the tweets table.
SELECT *, CAST(NULL AS TIMESTAMP) AS received_at FROM read_tweets
