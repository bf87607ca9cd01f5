-- Current laps with a lap time of zero or less.
SELECT md5(concat_ws('-', CAST(session_key AS VARCHAR), CAST(driver_number AS VARCHAR),
                          CAST(lap_number AS VARCHAR))) AS lap_id,
       session_key, driver_number, lap_number, lap_duration AS lap_time_seconds
FROM ({{_cur_laps}}) WHERE lap_duration <= 0
