SELECT event_rsvp_id, count(*) AS versions, CAST(sum(c) AS BIGINT) AS "rows" FROM (
  SELECT event_rsvp_id, event_id, membership_id, rsvp_status, responded_at, count(*) AS c
  FROM event_rsvps WHERE event_rsvp_id IS NOT NULL
  GROUP BY event_rsvp_id, event_id, membership_id, rsvp_status, responded_at
) GROUP BY 1 HAVING count(*) > 1
