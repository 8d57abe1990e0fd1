-- The UTC time of every readable created_at.
WITH well_shaped AS (
    SELECT DISTINCT created_at,
        try_strptime(created_at[5:20] || created_at[27:], '%b %d %H:%M:%S %Y') AS clock,
        TRY_CAST(created_at[22:23] AS INTEGER) * 60 + TRY_CAST(created_at[24:25] AS INTEGER) AS offset_minutes
    FROM tweets
    WHERE regexp_full_match(
        created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d\d[0-5]\d \d{4}'
    )
)
SELECT created_at, clock - to_minutes(offset_minutes * if(created_at[21] = '-', -1, 1)) AS posted_at
FROM well_shaped
WHERE clock IS NOT NULL AND offset_minutes <= 18 * 60
