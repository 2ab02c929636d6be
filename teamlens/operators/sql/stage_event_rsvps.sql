SELECT * FROM stg_event_rsvps
