WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, membership_id
                               ORDER BY responded_at DESC NULLS LAST, event_rsvp_id DESC, rsvp_status DESC) AS rn
  FROM stg_event_rsvps
), attended AS (
  SELECT DISTINCT p.person_id, e.event_id, e.event_start, e.event_end
  FROM latest l JOIN person_memberships p ON l.membership_id = p.membership_id
  JOIN stg_events e ON l.event_id = e.event_id
  WHERE l.rn = 1 AND l.rsvp_status = 1 AND e.event_end > e.event_start
)
SELECT a.person_id, a.event_id AS first_event_id, b.event_id AS second_event_id,
       max(least(a.event_end, b.event_end) - greatest(a.event_start, b.event_start)) AS overlap_seconds
FROM attended a JOIN attended b
  ON a.person_id = b.person_id AND a.event_id < b.event_id AND a.event_start < b.event_end AND b.event_start < a.event_end
GROUP BY 1, 2, 3
