WITH hosted AS (SELECT DISTINCT team_id, event_id FROM stg_events),
inv AS (SELECT h.team_id, r.rsvp_status FROM hosted h JOIN stg_event_rsvps r ON h.event_id = r.event_id)
SELECT t.team_id,
       (SELECT count(*) FROM hosted h WHERE h.team_id = t.team_id) AS events_hosted,
       (SELECT count(*) FROM inv WHERE inv.team_id = t.team_id) AS invitations,
       (SELECT count(*) FROM inv WHERE inv.team_id = t.team_id AND rsvp_status = 1) AS accepted,
       (SELECT count(*) FROM inv WHERE inv.team_id = t.team_id AND rsvp_status = 2) AS declined,
       (SELECT count(*) FROM inv WHERE inv.team_id = t.team_id AND rsvp_status = 0) AS unanswered
FROM (SELECT DISTINCT team_id FROM stg_teams) t
