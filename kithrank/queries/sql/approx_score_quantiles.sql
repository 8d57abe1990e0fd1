WITH sorted AS (
    SELECT contact_type, list(score ORDER BY score) AS scores, unnest([25, 50, 75, 90, 99]) AS "percent"
    FROM ranked_candidates GROUP BY contact_type
)
SELECT contact_type, "percent", scores[("percent" * len(scores) + 99) // 100] AS score, len(scores) AS score_count
FROM sorted
