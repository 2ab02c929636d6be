WITH recount AS (
  SELECT event_id, CAST(make_timestamp(responded_at * 1000000) AS DATE) AS rsvp_date, count(*) AS expected_total
  FROM stg_event_rsvps WHERE responded_at IS NOT NULL GROUP BY 1, 2
)
SELECT s.event_id, s.rsvp_date, s.accepted_rsvps, s.declined_rsvps, s.no_response_rsvps, r.expected_total,
       s.accepted_rsvps + s.declined_rsvps + s.no_response_rsvps AS calculated_total
FROM rsvp_summary s LEFT JOIN recount r ON s.event_id = r.event_id AND s.rsvp_date = r.rsvp_date
WHERE s.event_id IS NULL OR s.rsvp_date IS NULL
   OR s.accepted_rsvps IS NULL OR s.accepted_rsvps < 0 OR s.declined_rsvps IS NULL OR s.declined_rsvps < 0
   OR s.no_response_rsvps IS NULL OR s.no_response_rsvps < 0 OR r.expected_total IS NULL
   OR s.accepted_rsvps + s.declined_rsvps + s.no_response_rsvps <> r.expected_total
