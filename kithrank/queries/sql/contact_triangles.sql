WITH closed AS (
    SELECT a.user_id, count(*) AS n
    FROM neighbors a
    JOIN neighbors b ON b.user_id = a.user_id AND a.neighbor < b.neighbor
    JOIN neighbors c ON c.user_id = a.neighbor AND c.neighbor = b.neighbor
    GROUP BY a.user_id
)
SELECT user_id, count(*) AS degree, coalesce(n, 0) AS triangles,
    if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM neighbors LEFT JOIN closed USING (user_id)
GROUP BY user_id, n
