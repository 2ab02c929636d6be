WITH j AS (
  SELECT membership_id, CAST(date_trunc('week', CAST(make_timestamp(min(joined_at) * 1000000) AS DATE)) AS DATE) AS wk
  FROM stg_memberships WHERE joined_at IS NOT NULL GROUP BY 1
), mw AS (
  SELECT DISTINCT membership_id, CAST(date_trunc('week', CAST(make_timestamp(responded_at * 1000000) AS DATE)) AS DATE) AS wk
  FROM stg_event_rsvps WHERE responded_at IS NOT NULL
), weeks AS (
  SELECT CAST(w AS DATE) AS week_start_date
  FROM generate_series((SELECT CAST(min(wk) AS TIMESTAMP) FROM j), TIMESTAMP '2024-06-24', INTERVAL 7 DAY) AS t(w)
)
SELECT week_start_date,
       (SELECT count(*) FROM j WHERE j.wk = weeks.week_start_date) AS joined,
       (SELECT count(*) FROM mw JOIN j ON mw.membership_id = j.membership_id
         WHERE mw.wk = weeks.week_start_date AND j.wk < weeks.week_start_date) AS "returning"
FROM weeks
