-- Season standings rows with negative total points.
SELECT year, driver_number, driver_name, driver_code, team_name, total_points
FROM ({{agg_season_standings}}) WHERE total_points < 0
