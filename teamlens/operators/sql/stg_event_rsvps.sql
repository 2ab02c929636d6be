SELECT r.event_rsvp_id, r.event_id, r.membership_id, r.rsvp_status,
       CAST(sign(epoch_us(r.responded_at)) * ((abs(epoch_us(r.responded_at)) + 500000) // 1000000) AS BIGINT) AS responded_at
FROM event_rsvps r
JOIN stg_events e ON r.event_id = e.event_id
JOIN stg_memberships m ON r.membership_id = m.membership_id
WHERE r.event_rsvp_id IS NOT NULL AND r.event_id IS NOT NULL AND r.membership_id IS NOT NULL
  AND r.rsvp_status IN (0, 1, 2)
