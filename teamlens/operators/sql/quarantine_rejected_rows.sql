SELECT 'teams' AS relation, team_id AS record_id,
       CASE WHEN team_id IS NULL THEN 'null_key' ELSE 'unknown_country' END AS reason
FROM teams
WHERE team_id IS NULL OR country_code IS NULL
   OR country_code NOT IN (SELECT alpha_three FROM country_codes)
UNION ALL
SELECT 'memberships', membership_id,
       CASE WHEN membership_id IS NULL THEN 'null_key'
            WHEN team_id IS NULL THEN 'null_team'
            ELSE 'excluded_role' END
FROM memberships
WHERE membership_id IS NULL OR team_id IS NULL OR role_title IS NULL OR role_title = 'admin, member'
UNION ALL
SELECT 'team_events', event_id,
       CASE WHEN event_id IS NULL THEN 'null_key' ELSE 'null_team' END
FROM team_events
WHERE event_id IS NULL OR team_id IS NULL
UNION ALL
SELECT 'event_rsvps', event_rsvp_id, reason FROM (
  SELECT event_rsvp_id,
         CASE WHEN event_rsvp_id IS NULL OR event_id IS NULL OR membership_id IS NULL THEN 'null_key'
              WHEN rsvp_status IS NULL OR rsvp_status NOT IN (0, 1, 2) THEN 'bad_status'
              WHEN NOT EXISTS (SELECT 1 FROM stg_events e WHERE e.event_id = r.event_id) THEN 'unknown_event'
              WHEN NOT EXISTS (SELECT 1 FROM stg_memberships m WHERE m.membership_id = r.membership_id) THEN 'unknown_membership'
         END AS reason
  FROM event_rsvps r
) WHERE reason IS NOT NULL
