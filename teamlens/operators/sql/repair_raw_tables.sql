WITH named AS (
  SELECT t.*, c.alpha_three AS meant
  FROM (SELECT *, translate(regexp_replace(country_code, '\P{L}', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS written FROM teams) t
  LEFT JOIN country_codes c
    ON t.written IN (translate(c.alpha_two, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     translate(c.alpha_three, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
), entitled AS (
  SELECT *, translate(regexp_replace(role_title, '\P{L}', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS role FROM memberships
), rows AS (
  SELECT 'teams' AS table_name, team_id AS id, coalesce(meant <> country_code, false) AS repaired,
         team_id IS NOT NULL AND meant IS NOT NULL AS usable FROM named
  UNION ALL
  SELECT 'memberships', membership_id, coalesce(role IN ('admin', 'member') AND role <> role_title, false),
         membership_id IS NOT NULL AND team_id IS NOT NULL AND coalesce(role IN ('admin', 'member'), false) FROM entitled
  UNION ALL
  SELECT 'team_events', event_id, false, event_id IS NOT NULL AND team_id IS NOT NULL AND event_start IS NOT NULL FROM team_events
  UNION ALL
  SELECT 'event_rsvps', event_rsvp_id, false,
         event_rsvp_id IS NOT NULL AND event_id IS NOT NULL AND membership_id IS NOT NULL AND coalesce(rsvp_status IN (0, 1, 2), false)
  FROM event_rsvps
)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE repaired) AS rows_repaired,
       count(*) FILTER (WHERE NOT usable) AS rows_set_aside,
       count(*) FILTER (WHERE usable) - count(DISTINCT id) FILTER (WHERE usable) AS rows_merged,
       count(DISTINCT id) FILTER (WHERE usable) AS rows_left
FROM rows GROUP BY table_name
