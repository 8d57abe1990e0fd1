SELECT tbl, count(line_id) AS cnt
FROM (VALUES ('users'), ('contacts'), ('contact_tweets'), ('user_hashtags')) AS served(tbl)
LEFT JOIN parse_export_lines ON folder = tbl AND outcome = 'loaded'
GROUP BY tbl
