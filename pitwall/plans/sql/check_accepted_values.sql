-- Session types and compass points outside their accepted sets.
SELECT 'stage_sessions' AS model, 'session_type' AS column_name, session_type AS value,
       count(*) AS rows
FROM ({{stage_sessions}})
WHERE session_type IS NOT NULL AND session_type NOT IN
      ('Practice', 'Qualifying', 'Race', 'Sprint', 'Sprint Qualifying', 'Sprint Shootout')
GROUP BY session_type
UNION ALL
SELECT 'stage_weather', 'wind_cardinal', wind_cardinal, count(*)
FROM ({{stage_weather}})
WHERE wind_cardinal IS NOT NULL
  AND wind_cardinal NOT IN ('N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW')
GROUP BY wind_cardinal
