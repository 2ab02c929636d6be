SELECT event_date, count(DISTINCT team_id) AS distinct_active_teams
FROM (
  SELECT team_id, CAST(make_timestamp(event_start * 1000000) AS DATE) AS event_date FROM stg_events
  UNION ALL
  SELECT team_id, CAST(make_timestamp(created_at * 1000000) AS DATE) FROM stg_events
) WHERE event_date IS NOT NULL
GROUP BY event_date
