WITH ev AS (SELECT team_id, count(DISTINCT event_id) AS n FROM stg_events GROUP BY 1),
c AS (SELECT DISTINCT country_code, team_id FROM stg_teams),
r AS (
  SELECT c.country_code, c.team_id, coalesce(ev.n, 0) AS events_hosted,
         row_number() OVER (PARTITION BY c.country_code ORDER BY coalesce(ev.n, 0) DESC, c.team_id ASC) AS rnk
  FROM c LEFT JOIN ev ON c.team_id = ev.team_id
)
SELECT country_code, CAST(rnk AS INTEGER) AS rank, team_id, CAST(events_hosted AS BIGINT) AS events_hosted
FROM r WHERE rnk <= 3
