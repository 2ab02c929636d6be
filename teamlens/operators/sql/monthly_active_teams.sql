SELECT month_start, count(DISTINCT team_id) AS active_teams FROM (
  SELECT team_id, CAST(date_trunc('month', CAST(make_timestamp(event_start * 1000000) AS DATE)) AS DATE) AS month_start FROM stg_events
  UNION ALL
  SELECT team_id, CAST(date_trunc('month', CAST(make_timestamp(created_at * 1000000) AS DATE)) AS DATE) FROM stg_events
) WHERE month_start IS NOT NULL
GROUP BY 1
