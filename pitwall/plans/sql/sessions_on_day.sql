-- All session rows starting on the UTC day of the newest start.
SELECT session_key, meeting_key, session_name, session_type, date_start, date_end
FROM raw_sessions
WHERE date_start >= date_trunc('day', (SELECT max(timezone('UTC', date_start)) FROM raw_sessions)) AT TIME ZONE 'UTC'
  AND date_start < (date_trunc('day', (SELECT max(timezone('UTC', date_start)) FROM raw_sessions)) + INTERVAL 1 DAY) AT TIME ZONE 'UTC'
ORDER BY date_start
