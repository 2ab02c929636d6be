SELECT membership_id, count(*) AS accepted_invitations,
       count(*) FILTER (WHERE last_other > first_accepted) AS withdrawn_invitations,
       count(*) FILTER (WHERE last_other > first_accepted) / count(*) AS withdrawal_rate
FROM (
  SELECT event_id, membership_id,
         min(responded_at) FILTER (WHERE rsvp_status = 1) AS first_accepted,
         max(responded_at) FILTER (WHERE rsvp_status <> 1) AS last_other
  FROM stg_event_rsvps WHERE responded_at < epoch(TIMESTAMP '2024-07-01 00:00:00') GROUP BY 1, 2
) WHERE first_accepted IS NOT NULL GROUP BY 1
