-- Sessions started within 48 hours before one hour after the newest start.
SELECT DISTINCT session_key, meeting_key, CAST(year(timezone('UTC', date_start)) AS BIGINT) AS year,
       date_start
FROM raw_sessions
WHERE date_start >= (SELECT max(date_start) FROM raw_sessions) + INTERVAL 1 HOUR - INTERVAL 48 HOUR
ORDER BY date_start DESC
