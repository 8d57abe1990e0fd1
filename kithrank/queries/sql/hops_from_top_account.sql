WITH RECURSIVE reached(user_id, hops, via_user_id) USING KEY (user_id) AS (
    (SELECT user_id, 0, NULL::BIGINT FROM links GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
    UNION ALL
    SELECT contacted_user_id, hops + 1, min(user_id)
    FROM reached JOIN links USING (user_id)
    WHERE contacted_user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY contacted_user_id, hops
)
SELECT * FROM reached
