-- Compares two sets of recommendations, which the statement that uses it must name.
SELECT request_id,
    count(*) - count(a.rank) AS entered,
    count(*) - count(b.rank) AS dropped,
    count(*) FILTER (a.rank <> b.rank) AS moved,
    count(*) FILTER (
        a.screen_name <> b.screen_name OR a.description <> b.description OR a.tweet_text <> b.tweet_text
    ) AS reworded,
    max(contacted_user_id) FILTER (a.rank = 1) IS DISTINCT FROM max(contacted_user_id) FILTER (b.rank = 1)
        AS top_changed
FROM earlier_answers a FULL JOIN later_answers b USING (request_id, contacted_user_id)
GROUP BY request_id
HAVING entered + dropped + moved + reworded > 0
