-- Every stored lap row, as delivered.
SELECT _key, _id, meeting_key, session_key, driver_number, lap_number, date_start,
       duration_sector_1, duration_sector_2, duration_sector_3, i1_speed, i2_speed,
       is_pit_out_lap, lap_duration, segments_sector_1, segments_sector_2,
       segments_sector_3, st_speed
FROM raw_laps
