SELECT * EXCLUDE (msg_offset, msg_time, msg_value, doc, time_ms) FROM sent_events
