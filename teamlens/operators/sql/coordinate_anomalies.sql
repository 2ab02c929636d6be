SELECT event_id, team_id, latitude, longitude FROM stg_events
WHERE (latitude IS NULL) <> (longitude IS NULL)
   OR (latitude IS NOT NULL AND (isnan(latitude) OR latitude < -90 OR latitude > 90))
   OR (longitude IS NOT NULL AND (isnan(longitude) OR longitude < -180 OR longitude > 180))
