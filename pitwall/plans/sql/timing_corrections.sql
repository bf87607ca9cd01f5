-- Changes of a measure between successive versions of a record.
WITH v AS (
  SELECT 'laps' AS feed, _key, _id, session_key, driver_number,
         CAST(lap_duration AS DOUBLE) AS v FROM raw_laps
  UNION
  SELECT 'position' AS feed, _key, _id, session_key, driver_number,
         CAST(position AS DOUBLE) AS v FROM raw_position
  UNION
  SELECT 'championship_drivers' AS feed, _key, _id, session_key, driver_number,
         CAST(points_current AS DOUBLE) AS v FROM raw_championship_drivers
  UNION
  SELECT 'pit' AS feed, _key, _id, session_key, driver_number,
         CAST(stop_duration AS DOUBLE) AS v FROM raw_pit),
c AS (
  SELECT feed, _key AS record_key, _id AS version_id, lag(_id) OVER w AS previous_version_id,
         session_key, driver_number, lag(v) OVER w AS old_value, v AS new_value
  FROM v WINDOW w AS (PARTITION BY feed, _key ORDER BY _id))
SELECT * FROM c
WHERE previous_version_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
