SELECT m.team_id, count(*) AS memberships,
       count(*) FILTER (WHERE m.membership_id NOT IN (SELECT membership_id FROM stg_event_rsvps)) AS silent_memberships
FROM (SELECT DISTINCT team_id, membership_id FROM stg_memberships) m
GROUP BY 1
