SELECT * FROM events_per_region
WHERE events_hosted IS NULL OR events_hosted < 0 OR country_code IS NULL
   OR NOT regexp_full_match(country_code, '[A-Z]{3}')
   OR (substr(country_code, 1, 1) = substr(country_code, 2, 1) AND substr(country_code, 2, 1) = substr(country_code, 3, 1))
