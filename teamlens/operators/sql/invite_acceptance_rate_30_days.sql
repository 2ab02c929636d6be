SELECT CAST((((20000 * a + n) // (2 * n)) * 0.01) AS DECIMAL(5,2)) AS acceptance_rate_pct FROM (
  SELECT count(*) FILTER (WHERE r.rsvp_status = 1) AS a, count(*) AS n
  FROM stg_event_rsvps r JOIN stg_events e ON r.event_id = e.event_id
  WHERE e.event_start >= epoch(TIMESTAMP '2024-05-31 00:00:00') AND e.event_start < epoch(TIMESTAMP '2024-07-01 00:00:00')
) WHERE n > 0
