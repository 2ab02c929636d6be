SELECT event_id, CAST(make_timestamp(responded_at * 1000000) AS DATE) AS rsvp_date,
       count(*) FILTER (WHERE rsvp_status = 1) AS accepted_rsvps,
       count(*) FILTER (WHERE rsvp_status = 2) AS declined_rsvps,
       count(*) FILTER (WHERE rsvp_status = 0) AS no_response_rsvps
FROM stg_event_rsvps WHERE responded_at IS NOT NULL
GROUP BY 1, 2
