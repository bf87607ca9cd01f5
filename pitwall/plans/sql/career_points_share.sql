-- Career points over all points scored in the races a driver entered.
WITH r AS (SELECT * FROM ({{fct_race_results}})),
d AS (SELECT driver_number, count(*) AS races, sum(points) AS career_points
      FROM r GROUP BY driver_number),
f AS (SELECT d.driver_number, (SELECT sum(x.points) FROM r x
                               WHERE x.session_key IN (SELECT y.session_key FROM r y
                                                       WHERE y.driver_number = d.driver_number))
             AS field_points
      FROM d)
SELECT d.driver_number, d.races, d.career_points, f.field_points,
       CASE WHEN f.field_points = 0 THEN NULL ELSE d.career_points / f.field_points END AS points_share
FROM d JOIN f USING (driver_number)
