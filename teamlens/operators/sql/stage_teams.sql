SELECT * FROM stg_teams
