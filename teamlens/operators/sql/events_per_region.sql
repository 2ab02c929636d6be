SELECT t.country_code, count(e.event_id) AS events_hosted
FROM stg_events e JOIN stg_teams t ON e.team_id = t.team_id
GROUP BY t.country_code
