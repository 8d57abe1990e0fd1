WITH RECURSIVE shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY contacted_user_id) AS share FROM links
), iterated(step, user_id, sends, influence) AS (
    SELECT 0, user_id, user_id IN (SELECT contacted_user_id FROM links), 1 / count(*) OVER ()
    FROM (SELECT DISTINCT user_id FROM neighbors)
    UNION ALL
    SELECT step + 1, user_id, sends,
        (0.15 + 0.85 * sum(if(sends, 0, influence)) OVER ()) / count(*) OVER () + 0.85 * coalesce(inflow, 0)
    FROM iterated LEFT JOIN (
        SELECT s.user_id, sum(share * influence) AS inflow
        FROM shares s JOIN iterated i ON i.user_id = s.contacted_user_id GROUP BY s.user_id
    ) USING (user_id)
    WHERE step < 20
)
SELECT user_id, influence FROM iterated WHERE step = 20
