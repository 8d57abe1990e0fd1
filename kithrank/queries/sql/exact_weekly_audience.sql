-- The figures that approx_weekly_audience estimates.
WITH weekly AS (
    SELECT DISTINCT user_id, date_trunc('week', posted_at)::DATE AS week_start, contacted_user_id
    FROM timed_edges WHERE posted_at IS NOT NULL
)
SELECT DISTINCT user_id, week_start, count(*) OVER (PARTITION BY user_id, week_start) AS week_senders,
    count(DISTINCT contacted_user_id) OVER (PARTITION BY user_id ORDER BY week_start) AS senders_to_date
FROM weekly
