-- Races after which a driver's running season points fell.
SELECT year, driver_number, session_key, previous_points, cumulative_points FROM (
  SELECT *, lag(cumulative_points) OVER (PARTITION BY year, driver_number
                                         ORDER BY race_number) AS previous_points
  FROM ({{points_progression}}))
WHERE cumulative_points < previous_points
