SELECT * FROM (
  SELECT event_id, team_id, event_start, event_end, created_at,
         CASE WHEN event_start IS NULL THEN 'missing_start'
              WHEN event_end IS NOT NULL AND event_end < event_start THEN 'end_before_start'
              WHEN created_at IS NOT NULL AND created_at > event_start THEN 'created_after_start'
         END AS anomaly
  FROM stg_events
) WHERE anomaly IS NOT NULL
