WITH latest AS (
  SELECT event_id, membership_id, rsvp_status FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, membership_id
                                 ORDER BY responded_at DESC NULLS LAST, event_rsvp_id DESC, rsvp_status DESC) AS rn
    FROM stg_event_rsvps
  ) WHERE rn = 1
)
SELECT event_id, count(*) AS invited,
       count(*) FILTER (WHERE rsvp_status = 1) AS attending,
       count(*) FILTER (WHERE rsvp_status = 2) AS declining,
       count(*) FILTER (WHERE rsvp_status = 0) AS undecided
FROM latest GROUP BY 1
