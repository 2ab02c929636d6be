SELECT * FROM new_vs_returning_members
WHERE week_start_date IS NULL
   OR new_event_participants_this_week IS NULL OR new_event_participants_this_week < 0
   OR returning_event_participants_this_week IS NULL OR returning_event_participants_this_week < 0
