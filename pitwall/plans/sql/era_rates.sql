-- Rates per regulation era.
WITH r AS (
  SELECT *, CASE WHEN year BETWEEN 1950 AND 1970 THEN '1950-1970'
                 WHEN year BETWEEN 1971 AND 1993 THEN '1971-1993'
                 WHEN year BETWEEN 1994 AND 2013 THEN '1994-2013'
                 WHEN year BETWEEN 2014 AND 2021 THEN '2014-2021'
                 ELSE '2022+' END AS era
  FROM ({{fct_race_results}}) WHERE finish_position IS NOT NULL AND year >= 1950),
e AS (
  SELECT era, count(*) AS races_entered,
         CAST(count(*) FILTER (WHERE is_winner) AS DOUBLE) / count(*) AS win_rate,
         CAST(count(*) FILTER (WHERE is_podium) AS DOUBLE) / count(*) AS podium_rate,
         avg(points) AS points_per_race
  FROM r GROUP BY era),
ds AS (
  SELECT era, avg(w) AS avg_wins_per_season, avg(p) AS avg_podiums_per_season FROM (
    SELECT era, driver_number, year, count(*) FILTER (WHERE is_winner) AS w,
           count(*) FILTER (WHERE is_podium) AS p
    FROM r GROUP BY era, driver_number, year) GROUP BY era),
rs AS (
  SELECT era, avg(n) AS races_per_season FROM (
    SELECT era, year, count(DISTINCT session_key) AS n FROM r GROUP BY era, year)
  GROUP BY era)
SELECT e.era, e.races_entered, e.win_rate, e.podium_rate, e.points_per_race,
       ds.avg_wins_per_season, ds.avg_podiums_per_season, rs.races_per_season
FROM e JOIN ds USING (era) JOIN rs USING (era)
