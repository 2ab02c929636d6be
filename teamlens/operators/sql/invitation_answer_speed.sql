WITH invitations AS (
  SELECT r.event_rsvp_id, e.team_id, min(r.responded_at) FILTER (WHERE r.rsvp_status IN (1, 2)) AS answered
  FROM stg_event_rsvps r JOIN stg_events e ON r.event_id = e.event_id GROUP BY 1, 2
), sent AS (
  SELECT event_rsvp_id,
         min(CAST(sign(epoch_us(sent_at)) * ((abs(epoch_us(sent_at)) + 500000) // 1000000) AS BIGINT)) AS sent
  FROM invitation_sends WHERE sent_at IS NOT NULL GROUP BY 1
), weekly AS (
  SELECT team_id, CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(sent / 86400) AS INT)) AS DATE) AS week_start_date,
         count(*) AS n,
         count(*) FILTER (WHERE answered - sent <= 86400) AS d1,
         count(*) FILTER (WHERE answered - sent <= 604800) AS d7
  FROM invitations JOIN sent USING (event_rsvp_id) GROUP BY 1, 2
)
SELECT team_id, week_start_date, n AS invitations,
       CAST((((20000 * d1 + n) // (2 * n)) * 0.01) AS DECIMAL(5,2)) AS answered_1_day_pct,
       CAST((((20000 * d7 + n) // (2 * n)) * 0.01) AS DECIMAL(5,2)) AS answered_7_days_pct
FROM weekly
