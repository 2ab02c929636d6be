SELECT 'country_codes' AS relation, 'name' AS column_name, CAST(name AS VARCHAR) AS value, count(*) AS occurrences
FROM country_codes WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'country_codes', 'alpha_two', alpha_two, count(*) FROM country_codes WHERE alpha_two IS NOT NULL GROUP BY alpha_two HAVING count(*) > 1
UNION ALL SELECT 'country_codes', 'alpha_three', alpha_three, count(*) FROM country_codes WHERE alpha_three IS NOT NULL GROUP BY alpha_three HAVING count(*) > 1
UNION ALL SELECT 'country_codes', 'country_code', CAST(country_code AS VARCHAR), count(*) FROM country_codes WHERE country_code IS NOT NULL GROUP BY country_code HAVING count(*) > 1
UNION ALL SELECT 'memberships', 'membership_id', membership_id, count(*) FROM memberships WHERE membership_id IS NOT NULL GROUP BY membership_id HAVING count(*) > 1
UNION ALL SELECT 'stg_event_rsvps', 'event_rsvp_id', event_rsvp_id, count(*) FROM stg_event_rsvps WHERE event_rsvp_id IS NOT NULL GROUP BY event_rsvp_id HAVING count(*) > 1
UNION ALL SELECT 'stg_teams', 'team_id', team_id, count(*) FROM stg_teams WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1
UNION ALL SELECT 'stg_memberships', 'membership_id', membership_id, count(*) FROM stg_memberships WHERE membership_id IS NOT NULL GROUP BY membership_id HAVING count(*) > 1
UNION ALL SELECT 'stg_events', 'event_id', event_id, count(*) FROM stg_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
