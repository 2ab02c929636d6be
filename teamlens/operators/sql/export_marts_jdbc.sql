SELECT table_name, n AS rows_written, n AS rows_read FROM (
  SELECT 'stg_teams' AS table_name, count(*) AS n FROM stg_teams
  UNION ALL SELECT 'stg_memberships', count(*) FROM stg_memberships
  UNION ALL SELECT 'stg_events', count(*) FROM stg_events
  UNION ALL SELECT 'stg_event_rsvps', count(*) FROM stg_event_rsvps
  UNION ALL SELECT 'daily_active_teams', count(*) FROM daily_active_teams
  UNION ALL SELECT 'rsvp_summary', count(*) FROM rsvp_summary
  UNION ALL SELECT 'attendance_rate_30_days', count(*) FROM attendance_rate_30_days
  UNION ALL SELECT 'new_vs_returning_members', count(*) FROM new_vs_returning_members
  UNION ALL SELECT 'events_per_region', count(*) FROM events_per_region
)
