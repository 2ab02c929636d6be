SELECT event_id, team_id,
       CAST(sign(epoch_us(event_start)) * ((abs(epoch_us(event_start)) + 500000) // 1000000) AS BIGINT) AS event_start,
       CAST(sign(epoch_us(event_end)) * ((abs(epoch_us(event_end)) + 500000) // 1000000) AS BIGINT) AS event_end,
       latitude, longitude,
       CAST(sign(epoch_us(created_at)) * ((abs(epoch_us(created_at)) + 500000) // 1000000) AS BIGINT) AS created_at
FROM team_events
WHERE event_id IS NOT NULL AND team_id IS NOT NULL
