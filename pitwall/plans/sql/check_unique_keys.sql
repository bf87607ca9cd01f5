-- Repeated non-NULL values of every declared unique column.
WITH m_laps AS ({{stage_laps}}), m_car AS ({{stage_car_data}}), m_wea AS ({{stage_weather}}),
m_sti AS ({{stage_stints}}), m_pos AS ({{stage_position}}), m_pit AS ({{stage_pit}}),
m_rc AS ({{stage_race_control}}), m_drv AS ({{stage_drivers}}), m_ses AS ({{stage_sessions}}),
m_mee AS ({{stage_meetings}}), m_chd AS ({{stage_championship_drivers}}),
d_drv AS ({{dim_drivers}}), d_tea AS ({{dim_teams}}), d_cir AS ({{dim_circuits}}),
f_res AS ({{fct_race_results}}), f_lap AS ({{fct_lap_analysis}}),
f_qua AS ({{fct_qualifying}}), f_pit AS ({{fct_pitstops}})
SELECT * FROM (
  SELECT 'stage_laps' AS model, 'lap_id' AS column_name, CAST(lap_id AS VARCHAR) AS value, count(*) AS occurrences FROM m_laps WHERE lap_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_car_data', 'telemetry_id', telemetry_id, count(*) FROM m_car WHERE telemetry_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_weather', 'weather_id', weather_id, count(*) FROM m_wea WHERE weather_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_stints', 'stint_id', stint_id, count(*) FROM m_sti WHERE stint_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_position', 'position_id', position_id, count(*) FROM m_pos WHERE position_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_pit', 'pit_stop_id', pit_stop_id, count(*) FROM m_pit WHERE pit_stop_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_race_control', 'race_control_id', race_control_id, count(*) FROM m_rc WHERE race_control_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_drivers', 'driver_session_id', driver_session_id, count(*) FROM m_drv WHERE driver_session_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_sessions', 'session_key', CAST(session_key AS VARCHAR), count(*) FROM m_ses WHERE session_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_meetings', 'meeting_key', CAST(meeting_key AS VARCHAR), count(*) FROM m_mee WHERE meeting_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'stage_championship_drivers', 'championship_driver_id', championship_driver_id, count(*) FROM m_chd WHERE championship_driver_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_drivers', 'driver_number', CAST(driver_number AS VARCHAR), count(*) FROM d_drv WHERE driver_number IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_teams', 'team_key', team_key, count(*) FROM d_tea WHERE team_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_circuits', 'circuit_key', CAST(circuit_key AS VARCHAR), count(*) FROM d_cir WHERE circuit_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'fct_race_results', 'result_id', result_id, count(*) FROM f_res WHERE result_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'fct_lap_analysis', 'lap_id', lap_id, count(*) FROM f_lap WHERE lap_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'fct_qualifying', 'qualifying_id', qualifying_id, count(*) FROM f_qua WHERE qualifying_id IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'fct_pitstops', 'pit_stop_id', pit_stop_id, count(*) FROM f_pit WHERE pit_stop_id IS NOT NULL GROUP BY 3
) WHERE occurrences > 1
