SELECT team_id,
       count(DISTINCT membership_id) FILTER (WHERE role_title = 'admin') AS admins,
       count(DISTINCT membership_id) FILTER (WHERE role_title = 'member') AS members,
       count(DISTINCT membership_id) FILTER (WHERE role_title NOT IN ('admin', 'member')) AS other_roles
FROM stg_memberships GROUP BY 1
