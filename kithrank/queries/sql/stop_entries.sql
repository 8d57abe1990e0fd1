-- The tag that each line of the stop list names.
SELECT translate(
    regexp_replace(line, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
) AS hashtag
FROM stop_hashtags
WHERE hashtag <> ''
