SELECT relation, 'not_null:' || column_name AS check_name, failures FROM (
  SELECT 'country_codes' AS relation, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS failures FROM country_codes
  UNION ALL SELECT 'country_codes', 'alpha_two', count(*) FILTER (WHERE alpha_two IS NULL) FROM country_codes
  UNION ALL SELECT 'country_codes', 'alpha_three', count(*) FILTER (WHERE alpha_three IS NULL) FROM country_codes
  UNION ALL SELECT 'memberships', 'membership_id', count(*) FILTER (WHERE membership_id IS NULL) FROM memberships
  UNION ALL SELECT 'stg_event_rsvps', 'event_rsvp_id', count(*) FILTER (WHERE event_rsvp_id IS NULL) FROM stg_event_rsvps
  UNION ALL SELECT 'stg_event_rsvps', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM stg_event_rsvps
  UNION ALL SELECT 'stg_event_rsvps', 'membership_id', count(*) FILTER (WHERE membership_id IS NULL) FROM stg_event_rsvps
  UNION ALL SELECT 'stg_teams', 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM stg_teams
  UNION ALL SELECT 'stg_memberships', 'membership_id', count(*) FILTER (WHERE membership_id IS NULL) FROM stg_memberships
  UNION ALL SELECT 'stg_memberships', 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM stg_memberships
  UNION ALL SELECT 'stg_events', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM stg_events
  UNION ALL SELECT 'stg_events', 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM stg_events
  UNION ALL SELECT 'stg_events', 'event_start', count(*) FILTER (WHERE event_start IS NULL) FROM stg_events
)
UNION ALL
SELECT rel, 'unique:' || col, count(*) FILTER (WHERE n > 1) FROM (
  SELECT 'country_codes' AS rel, 'name' AS col, count(*) AS n FROM country_codes WHERE name IS NOT NULL GROUP BY name
  UNION ALL SELECT 'country_codes', 'alpha_two', count(*) FROM country_codes WHERE alpha_two IS NOT NULL GROUP BY alpha_two
  UNION ALL SELECT 'country_codes', 'alpha_three', count(*) FROM country_codes WHERE alpha_three IS NOT NULL GROUP BY alpha_three
  UNION ALL SELECT 'country_codes', 'country_code', count(*) FROM country_codes WHERE country_code IS NOT NULL GROUP BY country_code
  UNION ALL SELECT 'memberships', 'membership_id', count(*) FROM memberships WHERE membership_id IS NOT NULL GROUP BY membership_id
  UNION ALL SELECT 'stg_event_rsvps', 'event_rsvp_id', count(*) FROM stg_event_rsvps GROUP BY event_rsvp_id
  UNION ALL SELECT 'stg_teams', 'team_id', count(*) FROM stg_teams GROUP BY team_id
  UNION ALL SELECT 'stg_memberships', 'membership_id', count(*) FROM stg_memberships GROUP BY membership_id
  UNION ALL SELECT 'stg_events', 'event_id', count(*) FROM stg_events GROUP BY event_id
) GROUP BY rel, col
UNION ALL
SELECT 'stg_event_rsvps', 'accepted_values:rsvp_status',
       count(DISTINCT rsvp_status) FILTER (WHERE rsvp_status IS NOT NULL AND rsvp_status NOT IN (0, 1, 2)) FROM stg_event_rsvps
UNION ALL
SELECT 'stg_memberships', 'accepted_values:role_title',
       count(DISTINCT role_title) FILTER (WHERE role_title IS NOT NULL AND role_title NOT IN ('admin', 'member')) FROM stg_memberships
UNION ALL SELECT 'attendance_rate_30_days', 'check_attendance_rate', count(*) FROM attendance_rate_30_days
  WHERE overall_attendance_rate_percentage_last_30_days < 0 OR overall_attendance_rate_percentage_last_30_days > 100
UNION ALL SELECT 'daily_active_teams', 'check_daily_active_teams', count(*) FROM daily_active_teams
  WHERE event_date IS NULL OR distinct_active_teams IS NULL OR distinct_active_teams < 0
UNION ALL SELECT 'events_per_region', 'check_events_per_region', count(*) FROM events_per_region
  WHERE events_hosted IS NULL OR events_hosted < 0 OR country_code IS NULL
     OR NOT regexp_full_match(country_code, '[A-Z]{3}')
     OR (substr(country_code, 1, 1) = substr(country_code, 2, 1) AND substr(country_code, 2, 1) = substr(country_code, 3, 1))
UNION ALL SELECT 'new_vs_returning_members', 'check_member_counts', count(*) FROM new_vs_returning_members
  WHERE week_start_date IS NULL OR new_event_participants_this_week IS NULL OR new_event_participants_this_week < 0
     OR returning_event_participants_this_week IS NULL OR returning_event_participants_this_week < 0
UNION ALL SELECT 'rsvp_summary', 'reconcile_rsvp_summary', count(*) FROM rsvp_summary s
  LEFT JOIN (SELECT event_id, CAST(make_timestamp(responded_at * 1000000) AS DATE) AS rsvp_date, count(*) AS n
             FROM stg_event_rsvps WHERE responded_at IS NOT NULL GROUP BY 1, 2) r
    ON s.event_id = r.event_id AND s.rsvp_date = r.rsvp_date
  WHERE r.n IS NULL OR s.accepted_rsvps + s.declined_rsvps + s.no_response_rsvps <> r.n
