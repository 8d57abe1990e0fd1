SELECT request_id, contacted_user_id, coalesce(screen_name, '') AS screen_name, coalesce(description, '') AS description
FROM lookup_contacts LEFT JOIN stored_users ON user_id = contacted_user_id
