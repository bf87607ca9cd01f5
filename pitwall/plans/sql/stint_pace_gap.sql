-- Race stint pace against the median stint mean of the race and compound.
WITH raw_st AS (
  SELECT session_key, year, circuit_short_name, driver_number, driver_name, stint_number,
         tyre_compound, count(*) AS stint_laps, avg(lap_time_seconds) AS avg_lap_seconds
  FROM ({{fct_lap_analysis}})
  WHERE session_type = 'Race' AND lap_time_seconds > 0 AND is_pit_out_lap = false
    AND upper(tyre_compound) <> 'UNKNOWN'
  GROUP BY ALL),
st AS (SELECT * REPLACE (upper(tyre_compound) AS tyre_compound) FROM raw_st),
f AS (SELECT session_key, tyre_compound, median(avg_lap_seconds) AS field_median_seconds,
             count(*) AS field_stints
      FROM st GROUP BY session_key, tyre_compound)
SELECT st.session_key, st.year, st.circuit_short_name, st.driver_number, st.driver_name,
       st.stint_number, st.tyre_compound, st.stint_laps, st.avg_lap_seconds,
       f.field_median_seconds, f.field_stints,
       st.avg_lap_seconds - f.field_median_seconds AS gap_to_field_seconds
FROM st JOIN f ON f.session_key = st.session_key AND f.tyre_compound = st.tyre_compound
