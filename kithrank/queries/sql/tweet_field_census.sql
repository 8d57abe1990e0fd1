WITH members AS (
    SELECT received_at, member.key, member.type
    FROM json_objects, json_each(line) AS member
    QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
)
SELECT key AS field_name,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    count(*) AS line_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members
GROUP BY ALL
