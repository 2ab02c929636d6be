SELECT event_id, event_start, count(*) AS responses, min(lead) AS min_lead_hours,
       median(lead) AS median_lead_hours, max(lead) AS max_lead_hours
FROM (
  SELECT r.event_id, s.event_start, (s.event_start - r.responded_at) / 3600.0 AS lead
  FROM stg_event_rsvps r
  JOIN (SELECT DISTINCT event_id, event_start FROM stg_events WHERE event_start IS NOT NULL) s ON r.event_id = s.event_id
  WHERE r.responded_at IS NOT NULL
) GROUP BY 1, 2
