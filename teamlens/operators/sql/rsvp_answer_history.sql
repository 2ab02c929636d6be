WITH v AS (
  SELECT DISTINCT event_id, membership_id, rsvp_status, responded_at AS valid_from
  FROM stg_event_rsvps WHERE responded_at IS NOT NULL
)
SELECT event_id, membership_id, rsvp_status, valid_from,
       lead(valid_from) OVER w AS valid_to,
       row_number() OVER (PARTITION BY event_id, membership_id ORDER BY valid_from DESC, rsvp_status DESC) = 1 AS is_current
FROM v
WINDOW w AS (PARTITION BY event_id, membership_id ORDER BY valid_from, rsvp_status)
