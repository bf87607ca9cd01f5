-- Every position row as delivered, with its UTC day.
SELECT _key, _id, meeting_key, session_key, driver_number, date, position,
       CAST(timezone('UTC', date) AS DATE) AS day
FROM raw_position
