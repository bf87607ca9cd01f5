-- Race pit stops numbered per driver, with the count and stationary total.
WITH p AS (
  SELECT * FROM ({{fct_pitstops}})
  WHERE session_key IN (SELECT session_key FROM ({{_cur_sessions}})
                        WHERE lower(session_type) = 'race'))
SELECT session_key, driver_number, lap_number, pit_time, pit_stop_seconds,
       row_number() OVER (PARTITION BY session_key, driver_number
                          ORDER BY lap_number, pit_time NULLS LAST, pit_stop_id) AS stop_number,
       count(*) OVER (PARTITION BY session_key, driver_number) AS stops_in_race,
       sum(pit_stop_seconds) OVER (PARTITION BY session_key, driver_number) AS total_stationary_seconds
FROM p
