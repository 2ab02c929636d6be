WITH mw AS (
  SELECT DISTINCT membership_id, CAST(date_trunc('week', CAST(make_timestamp(responded_at * 1000000) AS DATE)) AS DATE) AS wk
  FROM stg_event_rsvps WHERE responded_at IS NOT NULL
), runs AS (
  SELECT membership_id,
         (wk - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY membership_id ORDER BY wk) AS run
  FROM mw
), lengths AS (
  SELECT membership_id, run, count(*) AS n FROM runs GROUP BY 1, 2
)
SELECT s.membership_id, s.active_weeks, s.longest_streak_weeks, b.first_week, b.last_week
FROM (SELECT membership_id, CAST(sum(n) AS BIGINT) AS active_weeks, max(n) AS longest_streak_weeks
      FROM lengths GROUP BY 1) s
JOIN (SELECT membership_id, min(wk) AS first_week, max(wk) AS last_week FROM mw GROUP BY 1) b
  ON s.membership_id = b.membership_id
