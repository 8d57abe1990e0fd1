-- The requests whose parameters are in order, with the user as a number and the phrase decoded.
SELECT request_id, received_at, TRY_CAST(user_id AS BIGINT) AS user_id, contact_type, hashtag,
    CASE
        WHEN regexp_full_match(phrase, '([^%]|%[0-9A-Fa-f]{2})*') THEN url_decode(replace(phrase, '+', ' '))
        ELSE phrase
    END AS phrase
FROM requests JOIN validate_requests USING (request_id)
WHERE reason IS NULL
