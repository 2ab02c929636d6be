WITH daily AS (
  SELECT CAST(make_timestamp(responded_at * 1000000) AS DATE) AS day,
         count(*) FILTER (WHERE rsvp_status = 1) AS a, count(*) AS n
  FROM stg_event_rsvps WHERE responded_at IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(d AS DATE) AS as_of_date
  FROM generate_series((SELECT CAST(min(day) AS TIMESTAMP) FROM daily), (SELECT CAST(max(day) AS TIMESTAMP) FROM daily),
                       INTERVAL 1 DAY) AS t(d)
), windowed AS (
  SELECT days.as_of_date, sum(daily.a) AS a, sum(daily.n) AS n
  FROM days JOIN daily ON daily.day BETWEEN days.as_of_date - INTERVAL 30 DAY AND days.as_of_date
  GROUP BY 1
)
SELECT as_of_date, CAST(n AS BIGINT) AS rsvps, CAST((((20000 * a + n) // (2 * n)) * 0.01) AS DECIMAL(5,2)) AS attendance_rate_pct
FROM windowed WHERE n > 0
