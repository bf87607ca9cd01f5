-- Best lap, rank and gap per driver and qualifying phase.
WITH s AS ({{_cur_sessions}}),
l AS ({{_cur_laps}}),
rc AS (SELECT * FROM (SELECT * FROM raw_race_control
         QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1)
       WHERE date IS NOT NULL AND qualifying_phase IS NOT NULL),
p AS (
  SELECT l.session_key, l.driver_number, l.lap_duration,
         greatest(1, coalesce((
           SELECT arg_max(rc.qualifying_phase, (rc.date, rc.qualifying_phase)) FROM rc
           WHERE rc.session_key = l.session_key AND rc.date <= l.date_start), 1)) AS phase
  FROM l JOIN s ON s.session_key = l.session_key
  WHERE lower(s.session_type) IN ('qualifying', 'sprint qualifying', 'sprint shootout')
    AND l.lap_duration IS NOT NULL AND l.date_start IS NOT NULL)
SELECT session_key, driver_number, phase, count(*) AS timed_laps,
       min(lap_duration) AS best_lap_seconds,
       rank() OVER (PARTITION BY session_key, phase ORDER BY min(lap_duration)) AS phase_rank,
       min(lap_duration) - min(min(lap_duration)) OVER (PARTITION BY session_key, phase)
         AS gap_to_fastest_seconds
FROM p GROUP BY session_key, driver_number, phase
