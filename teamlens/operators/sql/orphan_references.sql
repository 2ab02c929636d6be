SELECT 'stg_memberships' AS relation, team_id, count(*) AS rows
FROM stg_memberships WHERE team_id NOT IN (SELECT team_id FROM stg_teams)
GROUP BY team_id
UNION ALL
SELECT 'stg_events', team_id, count(*)
FROM stg_events WHERE team_id NOT IN (SELECT team_id FROM stg_teams)
GROUP BY team_id
