-- Race classification per race session and driver with a position sample.
WITH races AS (
  SELECT session_key, meeting_key, year, circuit_short_name FROM ({{_cur_sessions}})
  WHERE lower(session_type) = 'race' AND is_cancelled = false),
fin AS ({{_last_position}}),
lp AS (
  SELECT session_key, driver_number, max(lap_number) AS laps_completed,
         sum(lap_duration) AS total_race_time_seconds
  FROM ({{_cur_laps}}) GROUP BY session_key, driver_number),
pts AS (
  SELECT session_key, driver_number, points_current - coalesce(points_start, 0) AS p
  FROM (SELECT * FROM raw_championship_drivers
        QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1)
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number
                             ORDER BY _id DESC, _key DESC) = 1),
ros AS ({{_roster}})
SELECT md5(concat_ws('-', CAST(r.session_key AS VARCHAR),
                          CAST(f.driver_number AS VARCHAR))) AS result_id,
       r.year, r.meeting_key, r.session_key, r.circuit_short_name, f.driver_number,
       ros.full_name AS driver_name, ros.name_acronym AS driver_code, ros.team_name,
       f.position AS finish_position, coalesce(pts.p, 0.0) AS points,
       lp.laps_completed, lp.total_race_time_seconds,
       f.position = 1 AS is_winner, f.position <= 3 AS is_podium
FROM races r
JOIN fin f ON f.session_key = r.session_key
LEFT JOIN lp ON lp.session_key = r.session_key AND lp.driver_number = f.driver_number
LEFT JOIN pts ON pts.session_key = r.session_key AND pts.driver_number = f.driver_number
LEFT JOIN ros ON ros.session_key = r.session_key AND ros.driver_number = f.driver_number
