SELECT * FROM daily_active_teams
WHERE event_date IS NULL OR distinct_active_teams IS NULL OR distinct_active_teams < 0
