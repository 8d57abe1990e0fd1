SELECT (row_number() OVER in_order)::INTEGER AS rank, *,
    sum(calls) OVER in_order / sum(calls) OVER () AS covered_share
FROM (SELECT user_id, contact_type, phrase, hashtag, count(*) AS calls FROM well_formed_requests GROUP BY ALL)
WINDOW in_order AS (ORDER BY calls DESC, user_id, contact_type, phrase, hashtag)
QUALIFY rank <= 50000
