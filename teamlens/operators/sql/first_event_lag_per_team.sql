SELECT c.team_id, c.created_at, f.first_event_start,
       CAST(floor((f.first_event_start - c.created_at) / 86400.0) AS BIGINT) AS lag_days
FROM (SELECT DISTINCT team_id, created_at FROM stg_teams WHERE created_at IS NOT NULL) c
JOIN (SELECT team_id, min(event_start) AS first_event_start FROM stg_events
      WHERE event_start IS NOT NULL GROUP BY 1) f ON c.team_id = f.team_id
