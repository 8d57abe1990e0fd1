SELECT request_id, CASE
    WHEN list_count([nullif(p, '') FOR p IN [user_id, contact_type, phrase, hashtag, client_time]]) < 5
        THEN 'missing_parameter'
    WHEN contact_type NOT IN ('reply', 'retweet', 'both') THEN 'bad_type'
    WHEN NOT list_bool_and([
        regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL FOR p IN [user_id, client_time]
    ]) THEN 'bad_number'
END AS reason
FROM requests
