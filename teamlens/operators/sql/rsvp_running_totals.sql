SELECT event_id, rsvp_date,
       CAST(sum(accepted_rsvps) OVER w AS BIGINT) AS accepted_to_date,
       CAST(sum(declined_rsvps) OVER w AS BIGINT) AS declined_to_date,
       CAST(sum(no_response_rsvps) OVER w AS BIGINT) AS no_response_to_date
FROM rsvp_summary
WINDOW w AS (PARTITION BY event_id ORDER BY rsvp_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
