-- Telemetry measures of every current lap over the samples between its start and end.
WITH l AS ({{_cur_laps}}),
c AS (SELECT * FROM raw_car_data
      QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _id DESC) = 1),
t AS (
  SELECT *, CASE WHEN lap_duration > 0 AND lap_duration < 'inf'::DOUBLE THEN date_start
              + to_microseconds(CAST(round(least(lap_duration, 1e9) * 1e6) AS BIGINT)) END AS done
  FROM l)
SELECT md5(concat_ws('-', CAST(t.session_key AS VARCHAR), CAST(t.driver_number AS VARCHAR),
                          CAST(t.lap_number AS VARCHAR))) AS lap_id,
       t.session_key, t.driver_number, t.lap_number, count(c._key) AS samples,
       avg(c.speed) AS avg_speed_kmh, max(c.speed) AS max_speed_kmh, max(c.rpm) AS max_rpm,
       avg(c.throttle) AS avg_throttle_pct, avg(c.brake) AS avg_brake_pct
FROM t LEFT JOIN c ON c.session_key = t.session_key AND c.driver_number = t.driver_number
                  AND c.date >= t.date_start AND c.date < t.done
GROUP BY t._key, t.session_key, t.driver_number, t.lap_number
