WITH p AS (
  SELECT t.country_code, t.team_activity, count(*) AS events_hosted
  FROM stg_events e JOIN stg_teams t ON e.team_id = t.team_id
  GROUP BY 1, 2
)
SELECT country_code, team_activity, events_hosted,
       CAST((((20000 * events_hosted + tot) // (2 * tot)) * 0.01) AS DECIMAL(5,2)) AS activity_share_pct
FROM (SELECT *, sum(events_hosted) OVER (PARTITION BY team_activity) AS tot FROM p)
