-- NULL counts of declared required columns that hold any.
WITH m_laps AS ({{stage_laps}}), m_car AS ({{stage_car_data}}), m_wea AS ({{stage_weather}}),
m_sti AS ({{stage_stints}}), m_pos AS ({{stage_position}}), m_pit AS ({{stage_pit}}),
m_rc AS ({{stage_race_control}}), m_drv AS ({{stage_drivers}}), m_ses AS ({{stage_sessions}}),
m_mee AS ({{stage_meetings}}), m_chd AS ({{stage_championship_drivers}}),
d_drv AS ({{dim_drivers}}), d_tea AS ({{dim_teams}}), d_con AS ({{dim_constructors}}),
d_cir AS ({{dim_circuits}}), f_res AS ({{fct_race_results}}), f_lap AS ({{fct_lap_analysis}}),
f_qua AS ({{fct_qualifying}}), f_pit AS ({{fct_pitstops}}),
counts AS (
  SELECT 'stage_laps' AS model, 'lap_id' AS column_name, count(*) FILTER (WHERE lap_id IS NULL) AS null_rows FROM m_laps
  UNION ALL SELECT 'stage_laps', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_laps
  UNION ALL SELECT 'stage_laps', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM m_laps
  UNION ALL SELECT 'stage_laps', 'lap_number', count(*) FILTER (WHERE lap_number IS NULL) FROM m_laps
  UNION ALL SELECT 'stage_car_data', 'telemetry_id', count(*) FILTER (WHERE telemetry_id IS NULL) FROM m_car
  UNION ALL SELECT 'stage_car_data', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_car
  UNION ALL SELECT 'stage_car_data', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM m_car
  UNION ALL SELECT 'stage_car_data', 'recorded_at', count(*) FILTER (WHERE recorded_at IS NULL) FROM m_car
  UNION ALL SELECT 'stage_weather', 'weather_id', count(*) FILTER (WHERE weather_id IS NULL) FROM m_wea
  UNION ALL SELECT 'stage_weather', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_wea
  UNION ALL SELECT 'stage_stints', 'stint_id', count(*) FILTER (WHERE stint_id IS NULL) FROM m_sti
  UNION ALL SELECT 'stage_stints', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_sti
  UNION ALL SELECT 'stage_stints', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM m_sti
  UNION ALL SELECT 'stage_position', 'position_id', count(*) FILTER (WHERE position_id IS NULL) FROM m_pos
  UNION ALL SELECT 'stage_position', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_pos
  UNION ALL SELECT 'stage_position', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM m_pos
  UNION ALL SELECT 'stage_position', 'race_position', count(*) FILTER (WHERE race_position IS NULL) FROM m_pos
  UNION ALL SELECT 'stage_pit', 'pit_stop_id', count(*) FILTER (WHERE pit_stop_id IS NULL) FROM m_pit
  UNION ALL SELECT 'stage_pit', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_pit
  UNION ALL SELECT 'stage_pit', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM m_pit
  UNION ALL SELECT 'stage_pit', 'lap_number', count(*) FILTER (WHERE lap_number IS NULL) FROM m_pit
  UNION ALL SELECT 'stage_race_control', 'race_control_id', count(*) FILTER (WHERE race_control_id IS NULL) FROM m_rc
  UNION ALL SELECT 'stage_race_control', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_rc
  UNION ALL SELECT 'stage_drivers', 'driver_session_id', count(*) FILTER (WHERE driver_session_id IS NULL) FROM m_drv
  UNION ALL SELECT 'stage_drivers', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_drv
  UNION ALL SELECT 'stage_drivers', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM m_drv
  UNION ALL SELECT 'stage_sessions', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_ses
  UNION ALL SELECT 'stage_sessions', 'meeting_key', count(*) FILTER (WHERE meeting_key IS NULL) FROM m_ses
  UNION ALL SELECT 'stage_meetings', 'meeting_key', count(*) FILTER (WHERE meeting_key IS NULL) FROM m_mee
  UNION ALL SELECT 'stage_meetings', 'season_year', count(*) FILTER (WHERE season_year IS NULL) FROM m_mee
  UNION ALL SELECT 'stage_championship_drivers', 'championship_driver_id', count(*) FILTER (WHERE championship_driver_id IS NULL) FROM m_chd
  UNION ALL SELECT 'stage_championship_drivers', 'session_key', count(*) FILTER (WHERE session_key IS NULL) FROM m_chd
  UNION ALL SELECT 'stage_championship_drivers', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM m_chd
  UNION ALL SELECT 'dim_drivers', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM d_drv
  UNION ALL SELECT 'dim_teams', 'team_key', count(*) FILTER (WHERE team_key IS NULL) FROM d_tea
  UNION ALL SELECT 'dim_constructors', 'constructor_key', count(*) FILTER (WHERE constructor_key IS NULL) FROM d_con
  UNION ALL SELECT 'dim_circuits', 'circuit_key', count(*) FILTER (WHERE circuit_key IS NULL) FROM d_cir
  UNION ALL SELECT 'fct_race_results', 'result_id', count(*) FILTER (WHERE result_id IS NULL) FROM f_res
  UNION ALL SELECT 'fct_lap_analysis', 'lap_id', count(*) FILTER (WHERE lap_id IS NULL) FROM f_lap
  UNION ALL SELECT 'fct_qualifying', 'qualifying_id', count(*) FILTER (WHERE qualifying_id IS NULL) FROM f_qua
  UNION ALL SELECT 'fct_pitstops', 'pit_stop_id', count(*) FILTER (WHERE pit_stop_id IS NULL) FROM f_pit)
SELECT model, column_name, null_rows FROM counts WHERE null_rows > 0
