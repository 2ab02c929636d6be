WITH c AS (
  SELECT team_id, CAST(make_timestamp(event_start * 1000000) AS DATE) AS d FROM stg_events
  UNION ALL
  SELECT team_id, CAST(make_timestamp(created_at * 1000000) AS DATE) FROM stg_events
)
SELECT t.country_code, c.d AS event_date, count(DISTINCT c.team_id) AS distinct_active_teams
FROM c JOIN (SELECT DISTINCT team_id, country_code FROM stg_teams) t ON c.team_id = t.team_id
WHERE c.d IS NOT NULL
GROUP BY 1, 2
