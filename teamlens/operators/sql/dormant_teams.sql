SELECT team_id, max(event_start) AS last_event_start
FROM stg_events
WHERE event_start IS NOT NULL AND event_start < epoch(TIMESTAMP '2024-07-01 00:00:00')
  AND team_id IN (SELECT team_id FROM stg_teams)
GROUP BY team_id
HAVING max(event_start) < epoch(TIMESTAMP '2024-04-02 00:00:00')
