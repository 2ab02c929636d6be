WITH j AS (
  SELECT membership_id, CAST(date_trunc('week', CAST(make_timestamp(min(joined_at) * 1000000) AS DATE)) AS DATE) AS wk
  FROM stg_memberships WHERE joined_at IS NOT NULL GROUP BY 1
), w AS (
  SELECT wk AS week_start_date, count(*) AS new_memberships FROM j GROUP BY 1
)
SELECT week_start_date, new_memberships,
       CAST(sum(new_memberships) OVER (ORDER BY week_start_date) AS BIGINT) AS total_memberships
FROM w
