-- The input lines that are exactly one JSON object.
SELECT * FROM tweet_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
