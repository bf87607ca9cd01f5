-- Child keys with no parent row, per relation.
WITH laps AS ({{stage_laps}}), ses AS ({{stage_sessions}}), mee AS ({{stage_meetings}}),
res AS ({{fct_race_results}}), pit AS ({{fct_pitstops}}), drv AS ({{dim_drivers}}),
tea AS ({{dim_teams}})
SELECT 'laps_to_sessions' AS relation, CAST(session_key AS VARCHAR) AS value, count(*) AS rows
FROM laps WHERE session_key IS NOT NULL
  AND session_key NOT IN (SELECT session_key FROM ses WHERE session_key IS NOT NULL)
GROUP BY session_key
UNION ALL
SELECT 'results_to_drivers', CAST(driver_number AS VARCHAR), count(*) FROM res
WHERE driver_number IS NOT NULL AND driver_number NOT IN (SELECT driver_number FROM drv)
GROUP BY driver_number
UNION ALL
SELECT 'results_to_teams', team_name, count(*) FROM res
WHERE team_name IS NOT NULL AND team_name NOT IN (SELECT team_name FROM tea)
GROUP BY team_name
UNION ALL
SELECT 'pitstops_to_drivers', CAST(driver_number AS VARCHAR), count(*) FROM pit
WHERE driver_number IS NOT NULL AND driver_number NOT IN (SELECT driver_number FROM drv)
GROUP BY driver_number
UNION ALL
SELECT 'sessions_to_meetings', CAST(meeting_key AS VARCHAR), count(*) FROM ses
WHERE meeting_key IS NOT NULL
  AND meeting_key NOT IN (SELECT meeting_key FROM mee WHERE meeting_key IS NOT NULL)
GROUP BY meeting_key
