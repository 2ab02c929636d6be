WITH recount AS (
  SELECT event_id, CAST(make_timestamp(responded_at * 1000000) AS DATE) AS rsvp_date, count(*) AS expected_total
  FROM stg_event_rsvps WHERE responded_at IS NOT NULL GROUP BY 1, 2
)
SELECT r.event_id, r.rsvp_date, r.expected_total,
       s.accepted_rsvps + s.declined_rsvps + s.no_response_rsvps AS calculated_total
FROM recount r LEFT JOIN rsvp_summary s ON s.event_id = r.event_id AND s.rsvp_date = r.rsvp_date
WHERE s.event_id IS NULL OR s.accepted_rsvps + s.declined_rsvps + s.no_response_rsvps <> r.expected_total
