WITH reached AS (
    SELECT a.user_id, b.contacted_user_id, count(*) AS via_count, sum(least(a.weight, b.weight))::BIGINT AS strength
    FROM links a JOIN links b ON a.contacted_user_id = b.user_id AND b.contacted_user_id <> a.user_id
    GROUP BY ALL
)
SELECT user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY via_count DESC, strength DESC, contacted_user_id DESC
    ))::INTEGER AS rank,
    contacted_user_id AS candidate_id, via_count, strength
FROM reached ANTI JOIN links USING (user_id, contacted_user_id)
QUALIFY rank <= 10
