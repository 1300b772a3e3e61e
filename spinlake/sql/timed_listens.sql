-- Listens with a usable time.
SELECT * FROM listens WHERE time_ms IS NOT NULL
