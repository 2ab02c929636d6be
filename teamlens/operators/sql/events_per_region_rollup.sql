WITH j AS (
  SELECT c.region, c.sub_region, m.country_code, m.events_hosted
  FROM events_per_region m JOIN country_codes c ON c.alpha_three = m.country_code
)
SELECT CAST(0 AS INTEGER) AS level, region, sub_region, country_code, CAST(sum(events_hosted) AS BIGINT) AS events_hosted
FROM j GROUP BY region, sub_region, country_code
UNION ALL
SELECT 1, region, sub_region, NULL, CAST(sum(events_hosted) AS BIGINT) FROM j GROUP BY region, sub_region
UNION ALL
SELECT 2, region, NULL, NULL, CAST(sum(events_hosted) AS BIGINT) FROM j GROUP BY region
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(sum(events_hosted) AS BIGINT) FROM j
