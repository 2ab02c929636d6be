WITH latest AS (
  SELECT event_id, membership_id, rsvp_status FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, membership_id
                                 ORDER BY responded_at DESC NULLS LAST, event_rsvp_id DESC, rsvp_status DESC) AS rn
    FROM stg_event_rsvps
  ) WHERE rn = 1
), upcoming AS (
  SELECT DISTINCT event_id, event_start FROM stg_events
  WHERE event_start >= epoch(TIMESTAMP '2024-07-01 00:00:00') AND event_start < epoch(TIMESTAMP '2024-07-08 00:00:00')
)
SELECT u.event_id, u.event_start,
       count(*) FILTER (WHERE l.rsvp_status = 0) AS undecided, count(*) AS invited
FROM upcoming u JOIN latest l ON u.event_id = l.event_id
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE l.rsvp_status = 0) > 0
