-- Every lake event with its time in epoch milliseconds, or null, and that time's hour and date.
SELECT *, date_trunc('hour', epoch_ms(time_ms)) AS event_hour, epoch_ms(time_ms)::DATE AS event_date
FROM (SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]{1,13}') THEN ts::BIGINT END AS time_ms FROM lake_events)
