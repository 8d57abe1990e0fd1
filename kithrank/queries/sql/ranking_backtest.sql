WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, contacted_user_id DESC) AS rank FROM links
), targets AS (
    SELECT DISTINCT sender_id AS user_id, recipient_id AS contacted_user_id
    FROM contact_edges WHERE sender_id <> recipient_id
), tested AS (
    SELECT user_id, count(*) AS target_count, list(rank) AS ranks
    FROM targets LEFT JOIN ranked USING (user_id, contacted_user_id)
    WHERE user_id IN (SELECT user_id FROM links)
    GROUP BY user_id
), cut AS (
    SELECT k, user_id, target_count, [rank FOR rank IN ranks IF rank <= k] AS hit_ranks
    FROM (VALUES (1), (3), (5), (10)) AS cutoffs(k) LEFT JOIN tested ON true
)
SELECT k, count(user_id) AS users_tested, coalesce(sum(len(hit_ranks)), 0)::BIGINT AS hits,
    avg(len(hit_ranks) / k) AS precision_at_k, avg(len(hit_ranks) / target_count) AS recall_at_k,
    avg(coalesce(1 / list_min(hit_ranks), 0)) FILTER (user_id IS NOT NULL) AS mrr
FROM cut
GROUP BY k
