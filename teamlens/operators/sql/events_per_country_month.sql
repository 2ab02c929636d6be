SELECT t.country_code,
       CAST(date_trunc('month', CAST(make_timestamp(e.event_start * 1000000) AS DATE)) AS DATE) AS month_start,
       count(*) AS events_hosted
FROM stg_events e JOIN stg_teams t ON e.team_id = t.team_id
WHERE e.event_start IS NOT NULL
GROUP BY 1, 2
