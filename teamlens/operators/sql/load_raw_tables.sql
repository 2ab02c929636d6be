SELECT 'country_codes' AS table_name, count(*) AS row_count FROM country_codes
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'memberships', count(*) FROM memberships
UNION ALL SELECT 'team_events', count(*) FROM team_events
UNION ALL SELECT 'event_rsvps', count(*) FROM event_rsvps
