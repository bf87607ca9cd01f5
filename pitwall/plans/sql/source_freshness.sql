-- Newest event per feed, its age at the last ingest log time, and a status.
WITH t AS (SELECT max(logged_at) AS as_of FROM ingest_objects),
l AS (
  SELECT 'raw_car_data' AS table_name, max(date) AS latest FROM raw_car_data
  UNION ALL SELECT 'raw_position', max(date) FROM raw_position
  UNION ALL SELECT 'raw_weather', max(date) FROM raw_weather
  UNION ALL SELECT 'raw_pit', max(date) FROM raw_pit
  UNION ALL SELECT 'raw_race_control', max(date) FROM raw_race_control
  UNION ALL SELECT 'raw_laps', max(date_start) FROM raw_laps
  UNION ALL SELECT 'raw_sessions', max(date_start) FROM raw_sessions
  UNION ALL SELECT 'raw_meetings', max(date_start) FROM raw_meetings
  UNION ALL SELECT 'ingest_objects', max(logged_at) FROM ingest_objects),
a AS (SELECT table_name, latest,
             (epoch_us(t.as_of) - epoch_us(latest)) / 3600000000.0 AS age_hours
      FROM l, t)
SELECT table_name, latest, age_hours,
       CASE WHEN latest IS NULL THEN 'error' WHEN age_hours > 720 THEN 'error'
            WHEN age_hours > 336 THEN 'warn' ELSE 'pass' END AS status
FROM a
