SELECT event_id, membership_id, event_rsvp_id, rsvp_status, responded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, membership_id
                               ORDER BY responded_at DESC NULLS LAST, event_rsvp_id DESC, rsvp_status DESC) AS rn
  FROM stg_event_rsvps
) WHERE rn = 1
