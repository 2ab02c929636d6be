SELECT team_activity, count(DISTINCT team_id) AS teams FROM stg_teams GROUP BY 1
