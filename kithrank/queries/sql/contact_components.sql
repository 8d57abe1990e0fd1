WITH RECURSIVE labelled(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT id, id FROM (SELECT unnest([user_id, contacted_user_id]) AS id FROM stored_contacts)
    UNION ALL
    SELECT neighbor, min(changed.component_id)
    FROM labelled changed JOIN neighbors USING (user_id) JOIN recurring.labelled known ON known.user_id = neighbor
    WHERE changed.component_id < known.component_id
    GROUP BY neighbor
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
