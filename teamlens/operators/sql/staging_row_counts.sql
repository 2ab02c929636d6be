SELECT 'stg_teams' AS relation, count(*) AS row_count FROM stg_teams
UNION ALL SELECT 'stg_memberships', count(*) FROM stg_memberships
UNION ALL SELECT 'stg_events', count(*) FROM stg_events
UNION ALL SELECT 'stg_event_rsvps', count(*) FROM stg_event_rsvps
