-- Every line as read.
SELECT file_path, line_no, value FROM event_lines
