SELECT line_id, line_text AS message FROM feed_lines WHERE starts_with(line_text, '{')
