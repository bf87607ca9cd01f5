-- Places and time to the leader lost between the laps before and after each race stop.
WITH c AS ({{race_lap_chart}}), p AS ({{fct_pitstops}}), sc AS ({{_safety_car_periods}}),
s AS ({{_cur_sessions}})
SELECT p.session_key, p.driver_number, p.lap_number, p.pit_time,
       b.lap_position AS position_before, a.lap_position AS position_after,
       a.lap_position - b.lap_position AS places_lost,
       a.gap_to_leader_seconds - b.gap_to_leader_seconds AS time_lost_seconds,
       EXISTS (SELECT 1 FROM sc WHERE sc.session_key = p.session_key AND p.pit_time >= sc.start_t
                 AND (sc.end_t IS NULL OR p.pit_time <= sc.end_t)) AS under_safety_car
FROM p
LEFT JOIN c b ON b.session_key = p.session_key AND b.driver_number = p.driver_number
  AND b.lap_number = p.lap_number - 1
LEFT JOIN c a ON a.session_key = p.session_key AND a.driver_number = p.driver_number
  AND a.lap_number = p.lap_number + 1
WHERE p.session_key IN (SELECT session_key FROM s
                        WHERE lower(session_type) = 'race' AND is_cancelled = false)
