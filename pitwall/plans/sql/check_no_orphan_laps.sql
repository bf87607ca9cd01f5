-- Race laps with no race-result row for their session and driver.
SELECT l.lap_id, l.session_key, l.driver_number, l.lap_number
FROM ({{fct_lap_analysis}}) l
WHERE lower(l.session_type) = 'race'
  AND NOT EXISTS (SELECT 1 FROM ({{fct_race_results}}) r
                  WHERE r.session_key = l.session_key AND r.driver_number = l.driver_number)
