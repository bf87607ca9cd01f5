-- Laps flagged when equal to the driver's fastest time in the session.
WITH l AS ({{_cur_laps}})
SELECT md5(concat_ws('-', CAST(session_key AS VARCHAR), CAST(driver_number AS VARCHAR),
                          CAST(lap_number AS VARCHAR))) AS lap_id,
       session_key, driver_number, lap_number, lap_duration AS lap_time_seconds,
       coalesce(lap_duration = min(lap_duration) OVER (PARTITION BY session_key, driver_number),
                false) AS is_personal_best
FROM l
