-- One topic message per line.
SELECT 'finance' AS topic, value FROM event_lines
