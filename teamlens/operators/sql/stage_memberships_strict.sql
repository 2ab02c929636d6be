SELECT membership_id, team_id, role_title,
       CAST(sign(epoch_us(joined_at)) * ((abs(epoch_us(joined_at)) + 500000) // 1000000) AS BIGINT) AS joined_at
FROM memberships
WHERE membership_id IS NOT NULL AND team_id IS NOT NULL AND role_title IN ('admin', 'member')
