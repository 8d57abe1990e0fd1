SELECT user_id, coalesce(b.screen_name, s.screen_name) AS screen_name,
    coalesce(b.description, s.description) AS description,
    CASE
        WHEN s.user_id IS NULL THEN 'inserted'
        WHEN b.user_id IS NULL THEN 'kept'
        WHEN b.screen_name = coalesce(s.screen_name, '') AND b.description = coalesce(s.description, '')
            THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM stored_users s FULL JOIN latest_profiles b USING (user_id)
