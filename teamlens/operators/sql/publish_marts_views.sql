SELECT 'daily_active_teams' AS view_name, count(*) AS row_count FROM daily_active_teams
UNION ALL SELECT 'rsvp_summary', count(*) FROM rsvp_summary
UNION ALL SELECT 'attendance_rate_30_days', count(*) FROM attendance_rate_30_days
UNION ALL SELECT 'new_vs_returning_members', count(*) FROM new_vs_returning_members
UNION ALL SELECT 'events_per_region', count(*) FROM events_per_region
