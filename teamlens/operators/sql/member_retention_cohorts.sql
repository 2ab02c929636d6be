WITH mw AS (
  SELECT DISTINCT membership_id, CAST(date_trunc('week', CAST(make_timestamp(responded_at * 1000000) AS DATE)) AS DATE) AS wk
  FROM stg_event_rsvps WHERE responded_at IS NOT NULL
), f AS (
  SELECT membership_id, min(wk) AS cohort_week FROM mw GROUP BY 1
)
SELECT f.cohort_week, CAST((mw.wk - f.cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS active_members
FROM mw JOIN f ON mw.membership_id = f.membership_id
GROUP BY 1, 2
