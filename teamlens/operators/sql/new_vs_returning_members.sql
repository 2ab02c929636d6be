WITH mw AS (
  SELECT DISTINCT membership_id,
         CAST(date_trunc('week', CAST(make_timestamp(responded_at * 1000000) AS DATE)) AS DATE) AS wk
  FROM stg_event_rsvps WHERE responded_at IS NOT NULL
), firsts AS (
  SELECT membership_id, min(wk) AS first_wk FROM mw GROUP BY membership_id
), weeks AS (
  SELECT CAST(w AS DATE) AS week_start_date
  FROM generate_series((SELECT CAST(min(first_wk) AS TIMESTAMP) FROM firsts),
                       TIMESTAMP '2024-06-24', INTERVAL 7 DAY) AS t(w)
)
SELECT w.week_start_date,
       (SELECT count(*) FROM firsts f WHERE f.first_wk = w.week_start_date) AS new_event_participants_this_week,
       (SELECT count(*) FROM mw JOIN firsts f USING (membership_id)
         WHERE mw.wk = w.week_start_date AND f.first_wk < w.week_start_date) AS returning_event_participants_this_week
FROM weeks w
