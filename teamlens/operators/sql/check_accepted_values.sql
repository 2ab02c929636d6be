SELECT 'stg_event_rsvps' AS relation, 'rsvp_status' AS column_name, CAST(rsvp_status AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_event_rsvps WHERE rsvp_status IS NOT NULL AND rsvp_status NOT IN (0, 1, 2) GROUP BY rsvp_status
UNION ALL
SELECT 'stg_memberships', 'role_title', role_title, count(*)
FROM stg_memberships WHERE role_title IS NOT NULL AND role_title NOT IN ('admin', 'member') GROUP BY role_title
