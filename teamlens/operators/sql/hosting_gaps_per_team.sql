WITH d AS (
  SELECT DISTINCT team_id, CAST(make_timestamp(event_start * 1000000) AS DATE) AS day
  FROM stg_events WHERE event_start IS NOT NULL
), g AS (
  SELECT team_id, day - lag(day) OVER (PARTITION BY team_id ORDER BY day) AS gap FROM d
)
SELECT team_id, count(*) AS active_days, CAST(max(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY 1
