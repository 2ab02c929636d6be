SELECT DISTINCT team_id, team_activity, country_code, created_at FROM stg_teams
WHERE team_id NOT IN (SELECT team_id FROM stg_events)
