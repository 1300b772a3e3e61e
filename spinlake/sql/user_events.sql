-- Events of any page with a user and a usable time.
SELECT * FROM dated_events WHERE user_id <> '' AND time_ms IS NOT NULL
