SELECT 'teams' AS relation, CAST(team_id AS VARCHAR) AS record_id, count(*) AS copies
FROM teams GROUP BY team_id, team_activity, country_code, created_at HAVING count(*) > 1
UNION ALL
SELECT 'memberships', membership_id, count(*) FROM (SELECT membership_id, team_id, role_title, joined_at FROM memberships)
GROUP BY membership_id, team_id, role_title, joined_at HAVING count(*) > 1
UNION ALL
SELECT 'team_events', event_id, count(*) FROM team_events
GROUP BY event_id, team_id, event_start, event_end, latitude, longitude, created_at HAVING count(*) > 1
UNION ALL
SELECT 'event_rsvps', event_rsvp_id, count(*) FROM event_rsvps
GROUP BY event_rsvp_id, event_id, membership_id, rsvp_status, responded_at HAVING count(*) > 1
