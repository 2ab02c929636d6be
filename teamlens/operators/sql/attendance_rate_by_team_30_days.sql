WITH r AS (
  SELECT * FROM stg_event_rsvps
  WHERE responded_at >= epoch(TIMESTAMP '2024-05-31 00:00:00') AND responded_at < epoch(TIMESTAMP '2024-07-01 00:00:00')
), p AS (
  SELECT h.team_id, r.rsvp_status FROM r JOIN (SELECT DISTINCT event_id, team_id FROM stg_events) h ON r.event_id = h.event_id
)
SELECT team_id, n AS rsvps, CAST((((20000 * a + n) // (2 * n)) * 0.01) AS DECIMAL(5,2)) AS attendance_rate_pct
FROM (SELECT team_id, count(*) FILTER (WHERE rsvp_status = 1) AS a, count(*) AS n FROM p GROUP BY 1)
