SELECT CAST(date_trunc('week', CAST(make_timestamp(responded_at * 1000000) AS DATE)) AS DATE) AS week_start_date,
       count(DISTINCT membership_id) AS active_members
FROM stg_event_rsvps WHERE responded_at IS NOT NULL
GROUP BY 1
