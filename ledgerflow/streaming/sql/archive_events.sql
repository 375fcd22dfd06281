-- Every raw line with the start of its 10-minute arrival bucket.
SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at) AS bucket, value FROM event_lines
