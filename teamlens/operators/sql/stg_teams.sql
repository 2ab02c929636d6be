SELECT t.team_id, t.team_activity, t.country_code,
       CAST(sign(epoch_us(t.created_at)) * ((abs(epoch_us(t.created_at)) + 500000) // 1000000) AS BIGINT) AS created_at
FROM teams t
JOIN country_codes c ON t.country_code = c.alpha_three
WHERE t.team_id IS NOT NULL
