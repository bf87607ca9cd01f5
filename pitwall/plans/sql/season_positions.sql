-- Championship order per season, summed across a driver's teams.
WITH t AS (
  SELECT year, driver_number, count(*) AS races, sum(points) AS total_points,
         count(*) FILTER (WHERE is_winner) AS wins,
         count(*) FILTER (WHERE is_podium) AS podiums
  FROM ({{fct_race_results}}) WHERE finish_position IS NOT NULL
  GROUP BY year, driver_number)
SELECT t.*, (SELECT 1 + count(*) FROM t o
             WHERE o.year IS NOT DISTINCT FROM t.year
               AND (o.total_points > t.total_points
                    OR (o.total_points = t.total_points AND o.wins > t.wins)
                    OR (o.total_points = t.total_points AND o.wins = t.wins
                        AND o.podiums > t.podiums))) AS season_position
FROM t
