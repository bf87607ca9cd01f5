-- Race pace per compound and five-lap tyre-age band, against the freshest band.
WITH ok AS (SELECT lap_id, session_key, driver_number, lap_number
            FROM ({{flag_accurate_laps}}) WHERE is_accurate),
l AS (
  SELECT a.* REPLACE (upper(a.tyre_compound) AS tyre_compound)
  FROM ({{fct_lap_analysis}}) a
  WHERE a.session_type = 'Race' AND upper(a.tyre_compound) <> 'UNKNOWN'
    AND a.tyre_age IS NOT NULL AND a.lap_time_seconds > 0
    AND EXISTS (SELECT 1 FROM ok WHERE ok.lap_id = a.lap_id AND ok.session_key = a.session_key
                  AND ok.driver_number = a.driver_number AND ok.lap_number = a.lap_number)),
b AS (
  SELECT session_key, year, circuit_short_name, tyre_compound,
         CAST(floor(tyre_age / 5) * 5 AS BIGINT) AS tyre_age_band,
         count(*) AS laps, count(DISTINCT driver_number) AS drivers,
         avg(lap_time_seconds) AS avg_lap_seconds, min(lap_time_seconds) AS best_lap_seconds
  FROM l GROUP BY ALL)
SELECT *, avg_lap_seconds - first_value(avg_lap_seconds) OVER (
            PARTITION BY session_key, tyre_compound ORDER BY tyre_age_band
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pace_loss_seconds
FROM b
