SELECT CAST((((20000 * a + n) // (2 * n)) * 0.01) AS DECIMAL(5,2)) AS overall_attendance_rate_percentage_last_30_days
FROM (
  SELECT count(*) FILTER (WHERE rsvp_status = 1) AS a, count(*) AS n
  FROM stg_event_rsvps
  WHERE responded_at >= epoch(TIMESTAMP '2024-05-31 00:00:00')
    AND responded_at < epoch(TIMESTAMP '2024-07-01 00:00:00')
) WHERE n > 0
