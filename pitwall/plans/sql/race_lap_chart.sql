-- Running order, gap and places gained per completed race lap.
WITH s AS ({{_cur_sessions}}),
l AS (
  SELECT * FROM ({{_cur_laps}})
  WHERE session_key IN (SELECT session_key FROM s
                        WHERE lower(session_type) = 'race' AND is_cancelled = false)
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number
                             ORDER BY _id DESC, _key DESC) = 1),
d AS (
  SELECT a.session_key, a.driver_number, a.lap_number, coalesce(
           CASE WHEN a.lap_duration > 0 AND a.lap_duration < 'inf'::DOUBLE THEN a.date_start
             + to_microseconds(CAST(round(least(a.lap_duration, 1e9) * 1e6) AS BIGINT)) END,
           b.date_start) AS completed_at
  FROM l a LEFT JOIN l b ON b.session_key = a.session_key
    AND b.driver_number = a.driver_number AND b.lap_number = a.lap_number + 1),
c AS (
  SELECT *, rank() OVER (PARTITION BY session_key, lap_number ORDER BY completed_at)
              AS lap_position,
         (epoch_us(completed_at) - min(epoch_us(completed_at))
           OVER (PARTITION BY session_key, lap_number)) / 1e6 AS gap_to_leader_seconds
  FROM d WHERE completed_at IS NOT NULL)
SELECT c.*, b.lap_position - c.lap_position AS places_gained
FROM c LEFT JOIN c b ON b.session_key = c.session_key
  AND b.driver_number = c.driver_number AND b.lap_number = c.lap_number - 1
