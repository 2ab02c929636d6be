SELECT 'country_codes' AS relation, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS failures FROM country_codes
UNION ALL SELECT 'country_codes', 'alpha_two', count(*) FILTER (WHERE alpha_two IS NULL) FROM country_codes
UNION ALL SELECT 'country_codes', 'alpha_three', count(*) FILTER (WHERE alpha_three IS NULL) FROM country_codes
UNION ALL SELECT 'memberships', 'membership_id', count(*) FILTER (WHERE membership_id IS NULL) FROM memberships
UNION ALL SELECT 'stg_event_rsvps', 'event_rsvp_id', count(*) FILTER (WHERE event_rsvp_id IS NULL) FROM stg_event_rsvps
UNION ALL SELECT 'stg_event_rsvps', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM stg_event_rsvps
UNION ALL SELECT 'stg_event_rsvps', 'membership_id', count(*) FILTER (WHERE membership_id IS NULL) FROM stg_event_rsvps
UNION ALL SELECT 'stg_teams', 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM stg_teams
UNION ALL SELECT 'stg_memberships', 'membership_id', count(*) FILTER (WHERE membership_id IS NULL) FROM stg_memberships
UNION ALL SELECT 'stg_memberships', 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM stg_memberships
UNION ALL SELECT 'stg_events', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM stg_events
UNION ALL SELECT 'stg_events', 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM stg_events
UNION ALL SELECT 'stg_events', 'event_start', count(*) FILTER (WHERE event_start IS NULL) FROM stg_events
